"""Raw record reading, strict modes, region files and tables updated in place."""

import os

import pytest
from pyspark.sql import functions as F

from tagatlas.plans import count_queries as cq
from tagatlas.plans import line_queries as lq
from tagatlas.sources.batches import read_batches
from tagatlas.sources.count_tables import COUNTS_SCHEMA
from tagatlas.sources.photo_records import parse_photo_lines, quarantine
from tagatlas.sources.regions import read_regions
from tests.helpers import sorted_rows, tables_dir

LINE_SCHEMA = "line_id bigint, source_file string, received_at timestamp, line string"


def _record(pid, tags, lon, lat, extra_tab=False):
    fields = [str(pid), "1@N01", "nick", "2010-01-01 00:00:00.0", "1262304000", "", "t", "d", tags, "",
              lon, lat, "16", "p", "u", "l", "lu", "1", "2", "s", "so", "jpg", "0"]
    return "\t".join(fields) + ("\t" if extra_tab else "")


# Made-up raw lines: good, short, empty and junk coordinates, blank.
LINES = [(1, _record(10, "a,b", "2.5", "3.5")), (2, "10\tonly\tthree"), (3, _record(11, "x", "", "1")),
         (4, _record(12, "y", "abc", "1")), (5, ""), (6, _record(13, "z", " NaN", "1\r", extra_tab=True))]


def _lines(spark):
    rows = [(i, "f", None, line) for i, line in LINES]
    return spark.createDataFrame(rows, LINE_SCHEMA).withColumn("received_at", F.current_timestamp())


def test_scan_types_fields(spark):
    rows = {r["line_id"]: r for r in parse_photo_lines(_lines(spark), keep=("line_id",)).collect()}
    assert rows[1]["photo_id"] == 10 and rows[1]["longitude"] == 2.5 and rows[1]["media_marker"] == 0
    assert rows[2]["user_id"] == "only" and rows[2]["user_tags"] is None
    assert rows[5]["photo_id"] is None and rows[5]["user_id"] is None
    assert rows[6]["latitude"] == 1.0


def test_quarantine_reasons(spark):
    got = {r["line_id"]: r["reason"] for r in quarantine(_lines(spark), keep=("line_id",)).collect()}
    assert got == {2: "too_few_fields", 3: "missing_coordinate", 4: "bad_coordinate", 5: "too_few_fields"}


def test_strict_load_fails_and_writes_nothing(spark, scratch):
    boxes = spark.read.parquet(f"{tables_dir('sf0.01')}/country_boxes.parquet")
    located = os.path.join(scratch, "located")
    with pytest.raises(Exception, match="unreadable photo record"):
        lq.load_photo_lines(_lines(spark), boxes, located, os.path.join(scratch, "q"), strict=True)
    assert read_batches(spark, located, lq.LOCATED_SCHEMA).count() == 0


def test_reload_replaces_rows(spark, scratch):
    boxes = spark.read.parquet(f"{tables_dir('sf0.01')}/country_boxes.parquet")
    lines = spark.read.parquet(f"{tables_dir('sf0.01')}/photo_lines.parquet")
    located, rejected = os.path.join(scratch, "l"), os.path.join(scratch, "q")
    first = lq.load_photo_lines(lines, boxes, located, rejected).count()
    again = lq.load_photo_lines(lines, boxes, located, rejected).count()
    part = lq.load_photo_lines(lines.where("received_at < '2008-01-01'"), boxes, located, rejected).count()
    assert first == again == part


def test_photo_table_batches_and_order(spark, scratch):
    lines = spark.read.parquet(f"{tables_dir('sf0.01')}/photo_lines.parquet")
    whole = sorted_rows(lq.photo_table_upsert(spark, tables_dir("sf0.01"), os.path.join(scratch, "a")))
    table = os.path.join(scratch, "b")
    late, early = lines.where("received_at >= '2010-01-01'"), lines.where("received_at < '2010-01-01'")
    lq.upsert_photo_batch(late, table)
    lq.upsert_photo_batch(early, table)
    assert sorted_rows(lq.upsert_photo_batch(late, table)) == whole


def test_tag_totals_upsert_is_idempotent_and_safe(spark, scratch):
    path = os.path.join(scratch, "totals")
    first = sorted(tuple(r) for r in cq.tag_counts_upsert(spark, tables_dir("sf0.01"), path).collect())
    again = sorted(tuple(r) for r in cq.tag_counts_upsert(spark, tables_dir("sf0.01"), path).collect())
    assert first == again
    broken = spark.createDataFrame([("AB", "x", 1)], COUNTS_SCHEMA).select(
        "country", "tag", F.raise_error("disk full").cast("bigint").alias("cnt"))
    with pytest.raises(Exception):
        cq.add_counts(broken, path, "broken")
    assert sorted(tuple(r) for r in cq.saved_totals(spark, path).collect()) == first
    # the batch that failed can still be added
    fixed = cq.add_counts(spark.createDataFrame([("AB", "x", 1)], COUNTS_SCHEMA), path, "broken")
    assert fixed.agg(F.sum("cnt")).first()[0] == sum(row[2] for row in first) + 1


def _one_box(spark):
    return spark.createDataFrame([("AB", 0, 0.0, 0.0, 9.0, 9.0, 4.0, 4.0)],
                                 "country string, country_id int, min_lon double, min_lat double, max_lon double, "
                                 "max_lat double, centre_lon double, centre_lat double")


def test_different_photos_with_equal_counts_both_count(spark, scratch):
    boxes = _one_box(spark)

    def photos(photo_id):
        return spark.createDataFrame([(photo_id, "u", "1", "beach", 1.0, 1.0)],
                                     "photo_id bigint, user_id string, date_uploaded string, user_tags string, "
                                     "longitude double, latitude double")
    path = os.path.join(scratch, "totals")
    for photo_id, total in ((1, 1), (2, 2), (1, 2)):
        assert [tuple(r) for r in cq.add_photo_batch(photos(photo_id), boxes, path).collect()] == [("AB", "beach", total)]


def test_a_line_counts_as_last_loaded(spark, scratch):
    boxes = spark.read.parquet(f"{tables_dir('sf0.01')}/country_boxes.parquet")
    paths = (os.path.join(scratch, "l"), os.path.join(scratch, "q"))
    for line in (_record(10, "a", "2.5", "3.5"), "short", _record(10, "b", "2.5", "3.5")):
        lines = spark.createDataFrame([(1, "f", None, line)], LINE_SCHEMA)
        tags = [r["user_tags"] for r in lq.load_photo_lines(lines, boxes, *paths).collect()]
        rejected = [r["reason"] for r in lq.read_rejected(spark, *paths).collect()]
        assert (tags, rejected) == (([], ["too_few_fields"]) if line == "short" else ([line.split("\t")[8]], []))


def test_top_tags_reports_keep_carriage_returns(spark, scratch):
    boxes = _one_box(spark)
    # a made-up tag with a carriage return inside
    lines = spark.createDataFrame([(1, "f", None, _record(10, "a\rb", "2.5", "3.5"))], LINE_SCHEMA)
    once = lq.top_tags_report(lines, boxes, os.path.join(scratch, "a"))
    staged = lq.staged_top_tags_report(lines, boxes, os.path.join(scratch, "c"), os.path.join(scratch, "b"))
    assert [r["tag"] for r in once.collect()] == [r["tag"] for r in staged.collect()] == ["a\rb"]


def test_region_csv_ids_and_duplicates(spark, scratch):
    boxes = spark.read.parquet(f"{tables_dir('sf0.01')}/country_boxes.parquet")
    path = os.path.join(scratch, "r.csv")
    boxes.drop("country_id").orderBy(F.rand(3)).coalesce(1).write.option("header", True).csv(path)
    assert sorted(read_regions(spark, path).collect()) == sorted(boxes.collect())
    dup = os.path.join(scratch, "dup.csv")
    boxes.drop("country_id").unionByName(boxes.drop("country_id").limit(1)).coalesce(1) \
         .write.option("header", True).csv(dup)
    with pytest.raises(ValueError, match="more than once"):
        read_regions(spark, dup)
