"""(country, tag) totals that stay true while photos arrive again with other tags or places.

Each photo counts once, by its latest delivery.  Each micro-batch saves the
deliveries that are newer than all earlier ones of their photo, beside what the
photo added to the totals before; a newer delivery takes that back and adds its
own.  The sums of these differences go to a folder named by the micro-batch's
number, and the totals are the sum over all folders.  A micro-batch that runs
again only looks at earlier ones and writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagatlas.functions.evaluation import with_evaluated_once
from tagatlas.functions.splitting import split_tags
from tagatlas.operators import geo
from tagatlas.operators.counting import merge_counts
from tagatlas.plans.line_queries import deliveries
from tagatlas.sources.batches import read_batches, write_batch
from tagatlas.streaming.common import CATCH_UP, arriving_files, run_until_caught_up
from tagatlas.streaming.running_counts import PHOTO_LINE_SCHEMA, TAG_COUNTS_SCHEMA

DELIVERY = "struct<received_at: long, line_id: long, country: string, tags: array<string>>"
PHOTOS_SCHEMA = f"photo_id long, newest {DELIVERY}, before {DELIVERY}"


def photo_deliveries(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Delivered photos with ``received_at`` in microseconds, ``tags`` and ``country``; null where they count nowhere."""
    finite = [F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) for c in ("longitude", "latitude")]
    read = deliveries(lines).select("photo_id", F.unix_micros("received_at").alias("received_at"), "line_id", "user_tags", *finite)
    located = with_evaluated_once(geo.reverse_geocode(read, regions), split_tags("user_tags"), "tags")
    return located.select("photo_id", "received_at", "line_id", "country", "tags")


def newest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per photo: ``photo_id`` and its ``newest`` delivery."""
    return deliveries.groupBy("photo_id").agg(F.max(F.struct("received_at", "line_id", "country", "tags")).alias("newest"))


def replacing_deliveries(photos: DataFrame, earlier: DataFrame) -> DataFrame:
    """``photos`` that are newer than all their ``earlier`` deliveries, with the newest of those as ``before``."""
    before = (earlier.join(photos, "photo_id", "left_semi").groupBy("photo_id").agg(F.max("newest").alias("before")))
    newer = F.struct("newest.received_at", "newest.line_id") > F.struct("before.received_at", "before.line_id")
    return photos.join(before, "photo_id", "left").where(F.col("before").isNull() | newer)


def replaced_counts(photos: DataFrame) -> DataFrame:
    """What newer deliveries change in the totals: -1 for each tag they take back, 1 for each that they add."""
    taken, added = (photos.where(f"{which}.country is not null").select(
        f"{which}.country", F.explode(f"{which}.tags").alias("tag"), F.lit(cnt).cast("long").alias("cnt"))
        for which, cnt in (("before", -1), ("newest", 1)))
    return merge_counts(taken.unionByName(added)).where("cnt != 0")


def start_current_tag_counts(spark: SparkSession, source_dir: str, regions: DataFrame, table_path: str, checkpoint: str,
                             files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the totals current over record lines landing in ``source_dir``."""
    lines = arriving_files(spark, source_dir, PHOTO_LINE_SCHEMA, files_per_batch)
    photos_path = f"{table_path}-photos"

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        earlier = read_batches(session, photos_path, PHOTOS_SCHEMA, "long").where(F.col("batch") < number)
        photos = newest_deliveries(batch).persist()
        write_batch(replacing_deliveries(photos, earlier), photos_path, number)
        photos.unpersist()
        saved = read_batches(session, photos_path, PHOTOS_SCHEMA, "long").where(F.col("batch") == number)
        write_batch(replaced_counts(saved), table_path, number)

    return (photo_deliveries(lines, regions).writeStream.foreachBatch(update)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start())


def read_current_tag_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The totals as of the last micro-batch, without pairs that no photo has any more."""
    return merge_counts(read_batches(spark, table_path, TAG_COUNTS_SCHEMA)).where("cnt != 0")


def stream_current_tag_counts(spark: SparkSession, source_dir: str, regions: DataFrame, table_path: str, checkpoint: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Catch up on every available file, then return the totals."""
    run_until_caught_up(start_current_tag_counts(spark, source_dir, regions, table_path, checkpoint, files_per_batch))
    return read_current_tag_counts(spark, table_path)
