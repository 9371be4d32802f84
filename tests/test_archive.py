"""Saved results under changing boxes, and owner summaries over ranges of days."""

import os

import pytest
from pyspark.sql import functions as F

from tagatlas.plans import estimate_queries as eq
from tagatlas.plans import revision_queries as rq
from tagatlas.plans.photo_queries import locate, located_tag_counts
from tests.helpers import sorted_rows, tables_dir


@pytest.fixture(scope="module")
def tables(spark):
    d = tables_dir("sf0.01")
    return spark.read.parquet(f"{d}/photos.parquet"), spark.read.parquet(f"{d}/country_boxes.parquet")


def _state(spark, path):
    records = rq.archived_records(spark, path).select("photo_id", "country", F.hash("user_tags", "longitude", "latitude"))
    return sorted(records.collect(), key=repr), sorted_rows(rq.archived_totals(spark, path))


def test_revised_archive_equals_a_fresh_one(spark, scratch, tables):
    photos, old = tables
    # some boxes grow, some get another centre, one goes
    new = old.where("country_id != 40").withColumn("max_lon", F.col("max_lon") + (F.col("country_id") % 7 == 0).cast("int")).withColumn(
        "centre_lat", F.when(F.col("country_id") % 5 == 0, F.col("min_lat")).otherwise(F.col("centre_lat")))
    revised, fresh = os.path.join(scratch, "revised"), os.path.join(scratch, "fresh")
    rq.save_archive(photos, old, revised)
    rq.save_archive(photos, new, fresh)
    saved = _state(spark, revised)
    assert saved[1] == sorted_rows(located_tag_counts(photos, old))
    broken = new.withColumn("centre_lat", F.when(F.col("country_id") > 100, F.raise_error("disk full")).otherwise(F.col("centre_lat")))
    with pytest.raises(Exception, match="disk full"):
        rq.revise_archive(spark, revised, old, broken)
    assert _state(spark, revised) == saved
    assert rq.revise_archive(spark, revised, old, new).count() > 0
    assert _state(spark, revised) == _state(spark, fresh)
    assert rq.revise_archive(spark, revised, old, new).count() == 0
    assert _state(spark, revised) == _state(spark, fresh)
    # back to the boxes before
    rq.revise_archive(spark, revised, new, old)
    assert _state(spark, revised) == saved


def test_owners_of_any_days_come_from_the_summaries(spark, scratch, tables):
    photos, boxes = tables
    path = os.path.join(scratch, "days")
    early = F.col("photo_id") % 2 == 0  # two batches whose days overlap
    eq.add_owner_days(photos.where(early), boxes, path, "first")
    eq.add_owner_days(photos.where(~early), boxes, path, "second")
    eq.add_owner_days(photos.where(~early), boxes, path, "second")
    located = locate(photos, boxes, ("user_id", "date_uploaded")).withColumn(
        "day", F.to_date(F.timestamp_seconds(F.col("date_uploaded").try_cast("bigint"))))
    for first, last in (("2005-01-01", "2014-12-31"), ("2009-03-05", "2009-07-19"), ("2010-01-01", "2010-01-01")):
        exact = {r["country"]: r["n"] for r in located.where(F.col("day").between(first, last))
                 .groupBy("country").agg(F.countDistinct("user_id").alias("n")).collect()}
        found = {r["country"]: r["users_estimate"] for r in eq.owners_between(spark, path, F.lit(first), F.lit(last)).collect()}
        assert found.keys() == exact.keys()
        off = [c for c, n in exact.items() if abs(found[c] - n) > (2 if n < 40 else 0.05 * n)]
        assert len(off) <= 0.05 * len(exact)
