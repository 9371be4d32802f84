"""Keeping saved results true after the country boxes change.

A saved archive holds the located records and the (country, tag) totals.  It
grows by steps: the first one saves everything, and each revision of the boxes
adds only the records that changed country and the counts that moved with
them.  Records and counts of a step are written together, so that a step that
fails leaves both as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators import geo
from tagatlas.operators.counting import merge_counts, tag_counts
from tagatlas.operators.tokens import explode_tags
from tagatlas.sources.batches import read_batches, write_batch
from tagatlas.sources.regions import BOX_COLUMNS

ARCHIVE_SCHEMA = ("record long, photo_id long, user_tags string, longitude double, latitude double, country string, "
                  "was string, tag string, cnt long, kind string")
RECORD_COLUMNS = ["record", "photo_id", "user_tags", "longitude", "latitude", "country"]


def _write_step(records: DataFrame, counts: DataFrame, path: str, step: int) -> None:
    """Records and counts as one written step; ``kind`` tells them apart."""
    rows = records.withColumn("kind", F.lit("record")).unionByName(
        counts.select("country", "tag", "cnt", F.lit("count").alias("kind")), allowMissingColumns=True)
    write_batch(rows, path, step, partition_by=("kind",))


def _tags_of(records: DataFrame, country: str) -> DataFrame:
    located = records.where(F.col(country).isNotNull()).select(F.col(country).alias("country"), "user_tags")
    return tag_counts(explode_tags(located, "user_tags", keep=["country"]))


def save_archive(photos: DataFrame, regions: DataFrame, path: str) -> None:
    """Save every record of ``photos`` with its country, and the totals, as the first step of a new archive."""
    numbered = photos.select("photo_id", "user_tags", "longitude", "latitude", F.monotonically_increasing_id().alias("record"))
    records = geo.reverse_geocode(numbered, regions).select(*RECORD_COLUMNS).checkpoint()
    _write_step(records, _tags_of(records, "country"), path, 0)


def _steps(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return read_batches(spark, path, ARCHIVE_SCHEMA, "int").where(F.col("kind") == kind)


def archived_records(spark: SparkSession, path: str) -> DataFrame:
    """Every saved record with its country as of the last revision."""
    last = F.max_by(F.struct(*RECORD_COLUMNS), "batch")
    return _steps(spark, path, "record").groupBy("record").agg(last.alias("last")).select("last.*")


def archived_totals(spark: SparkSession, path: str) -> DataFrame:
    """The (country, tag) totals as of the last revision; pairs that no record holds any more are gone."""
    return merge_counts(_steps(spark, path, "count")).where("cnt != 0")


def revise_archive(spark: SparkSession, path: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Bring an archive saved under the boxes ``old`` in line with ``new``; returns the records that change country.

    Only records inside a box that was added, removed or altered are located
    again.  ``was`` is the country before.  A second run changes nothing.
    """
    columns = ["country", "country_id", *BOX_COLUMNS]
    altered = old.select(columns).exceptAll(new.select(columns)).unionByName(new.select(columns).exceptAll(old.select(columns)))
    touched = geo.with_candidates(archived_records(spark, path), altered).where(F.size("_cands") > 0).drop("_cands")
    located = geo.reverse_geocode(touched.withColumnRenamed("country", "was"), new)
    changed = located.where(~F.col("country").eqNullSafe(F.col("was"))).select(*RECORD_COLUMNS, "was").checkpoint()
    if not changed.isEmpty():
        moved = _tags_of(changed, "country").unionByName(_tags_of(changed, "was").withColumn("cnt", -F.col("cnt")))
        step = read_batches(spark, path, ARCHIVE_SCHEMA, "int").agg(F.max("batch")).first()[0] + 1
        _write_step(changed, merge_counts(moved).where("cnt != 0"), path, step)
    return changed
