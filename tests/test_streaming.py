"""Streams stopped and restarted part way still count every line exactly once."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tagatlas.operators.counting import word_count
from tagatlas.operators.ranking import top_k_per_group
from tagatlas.plans.line_queries import line_tag_counts, readable_located
from tagatlas.streaming.daily_stream import daily_tag_counts, read_late_lines, stream_daily_counts
from tagatlas.streaming.locate_stream import stream_located_lines
from tagatlas.streaming.running_counts import stream_tag_counts, stream_top_tags, stream_word_counts
from tests.helpers import _norm, tables_dir


def _land(df, folder, order, pieces):
    """Write ``df`` into ``folder`` as ``pieces`` files in ``order``, one per append."""
    rows = df.withColumn("_p", F.ntile(pieces).over(Window.orderBy(order)))
    for i in range(1, pieces + 1):
        rows.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def _inputs(spark):
    d = tables_dir("sf0.01")
    return (spark.read.parquet(f"{d}/photo_lines.parquet"), spark.read.parquet(f"{d}/country_boxes.parquet"),
            spark.read.parquet(f"{d}/text_lines.parquet"))


def _rows(df):
    """Rows as a sorted list with NaN made comparable."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_word_counts_survive_restart(spark, scratch):
    _, _, text = _inputs(spark)
    src, table, ck = (os.path.join(scratch, x) for x in ("src", "table", "ck"))
    early, late = text.where("line_id % 2 = 0"), text.where("line_id % 2 = 1")
    _land(early, src, "line_id", 2)
    stream_word_counts(spark, src, table, ck, 1)
    _land(late, src, "line_id", 2)
    got = stream_word_counts(spark, src, table, ck, 1)
    stream_word_counts(spark, src, table, ck, 1)
    assert _rows(got) == _rows(word_count(text))


def test_tag_counts_and_ranking_survive_restart(spark, scratch):
    lines, boxes, _ = _inputs(spark)
    src = os.path.join(scratch, "src")
    first, second = lines.where("received_at < '2009-06-01'"), lines.where("received_at >= '2009-06-01'")
    _land(first, src, "received_at", 2)
    stream_tag_counts(spark, src, boxes, os.path.join(scratch, "t"), os.path.join(scratch, "ck1"), 1)
    stream_top_tags(spark, src, boxes, os.path.join(scratch, "r"), os.path.join(scratch, "ck2"), 5, 1)
    _land(second, src, "received_at", 2)
    counts = stream_tag_counts(spark, src, boxes, os.path.join(scratch, "t"), os.path.join(scratch, "ck1"), 1)
    ranking = stream_top_tags(spark, src, boxes, os.path.join(scratch, "r"), os.path.join(scratch, "ck2"), 5, 1)
    exact = line_tag_counts(lines, boxes)
    assert _rows(counts) == _rows(exact)
    assert _rows(ranking) == _rows(top_k_per_group(exact, 5).select("country", "tag", "cnt", "rnk"))


def test_located_lines_land_once(spark, scratch):
    lines, boxes, _ = _inputs(spark)
    src = os.path.join(scratch, "src")
    args = (boxes, os.path.join(scratch, "l"), os.path.join(scratch, "q"), os.path.join(scratch, "ck"), 1)
    _land(lines.where("received_at < '2009-06-01'"), src, "received_at", 2)
    stream_located_lines(spark, src, *args)
    _land(lines.where("received_at >= '2009-06-01'"), src, "received_at", 1)
    got = stream_located_lines(spark, src, *args)
    expected = readable_located(lines, boxes).drop("user_id")
    assert _rows(got) == _rows(expected)
    rejected = spark.read.parquet(os.path.join(scratch, "q"))
    assert rejected.count() + got.count() == lines.count()


def test_daily_counts_close_days_and_set_late_lines_aside(spark, scratch):
    lines, boxes, _ = _inputs(spark)
    src, table, ck = (os.path.join(scratch, x) for x in ("src", "table", "ck"))
    _land(lines.where("received_at < '2009-06-01'"), src, "received_at", 2)
    stream_daily_counts(spark, src, boxes, table, ck, 1)
    _land(lines.where("received_at >= '2009-06-01'"), src, "received_at", 2)
    got = stream_daily_counts(spark, src, boxes, table, ck, 1)
    secs = F.regexp_extract("line", "^(?:[^\\t]*\\t){4}([0-9]+)", 1).try_cast("bigint")
    on_time = lines.where(F.col("received_at") <= F.timestamp_seconds((F.floor(secs / 86400) + 3) * 86400))
    assert _rows(got) == _rows(daily_tag_counts(on_time, boxes))
    late = read_late_lines(spark, table)
    assert late.where(F.col("received_at") <= F.to_timestamp(F.date_add("day", 3))).count() == 0


def test_word_counts_keep_running_as_files_land(spark, scratch):
    from tagatlas.streaming.running_counts import read_word_counts, start_word_counts
    _, _, text = _inputs(spark)
    src, table, ck = (os.path.join(scratch, x) for x in ("src", "table", "ck"))
    _land(text.where("line_id % 2 = 0"), src, "line_id", 1)
    query = start_word_counts(spark, src, table, ck, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        _land(text.where("line_id % 2 = 1"), src, "line_id", 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert _rows(read_word_counts(spark, table)) == _rows(word_count(text))


def test_replayed_batch_is_applied_once(spark, scratch):
    from tagatlas.sources.batches import write_batch
    from tagatlas.streaming.running_counts import WORD_COUNTS_SCHEMA, read_word_counts
    table = os.path.join(scratch, "t")
    first = spark.createDataFrame([("a", 2), ("b", 1)], WORD_COUNTS_SCHEMA)
    write_batch(first, table, 0)
    write_batch(first, table, 0)  # the same micro-batch delivered again after a failure
    write_batch(spark.createDataFrame([("a", 5)], WORD_COUNTS_SCHEMA), table, 1)
    assert sorted(tuple(r) for r in read_word_counts(spark, table).collect()) == [("a", 7), ("b", 1)]


def test_closed_days_are_emitted_once(spark, scratch):
    from tagatlas.streaming.daily_stream import read_daily_counts
    lines, boxes, _ = _inputs(spark)
    src, table, ck = (os.path.join(scratch, x) for x in ("src", "table", "ck"))
    _land(lines, src, "received_at", 3)
    stream_daily_counts(spark, src, boxes, table, ck, 1)
    clock = lines.agg(F.max("received_at")).first()[0]
    closed = F.to_timestamp(F.date_add("day", 3)) < F.lit(clock)
    assert _rows(read_daily_counts(spark, table, include_open=False)) == _rows(read_daily_counts(spark, table).where(closed))


def test_totals_take_back_replaced_deliveries(spark, scratch):
    from tagatlas.streaming.current_counts import photo_deliveries, stream_current_tag_counts
    lines, boxes, _ = _inputs(spark)
    # half of the photos come again, with another tag, and a few of these to no place; some older copies come last
    again = lines.where("line_id % 2 = 0").select(
        (F.col("line_id") + 10**9).alias("line_id"), "source_file", (F.col("received_at") + F.expr("interval 1 day")).alias("received_at"),
        F.when(F.col("line_id") % 10 == 0, F.regexp_replace("line", "^((?:[^\\t]*\\t){10})[^\\t]*", "$1"))
        .otherwise(F.regexp_replace("line", "^((?:[^\\t]*\\t){8})", "$1moved,")).alias("line"))
    late = lines.where("line_id % 3 = 0").withColumn("received_at", F.col("received_at") - F.expr("interval 1 day"))
    src, table, ck = (os.path.join(scratch, x) for x in ("src", "table", "ck"))
    _land(lines, src, "received_at", 2)
    stream_current_tag_counts(spark, src, boxes, table, ck, 1)
    _land(again, src, "received_at", 1)
    _land(late, src, "line_id", 1)
    got = stream_current_tag_counts(spark, src, boxes, table, ck, 1)
    everything = photo_deliveries(lines.unionByName(again).unionByName(late), boxes)
    newest = everything.groupBy("photo_id").agg(F.max(F.struct("received_at", "line_id", "country", "tags")).alias("d")).select("d.*")
    expected = newest.where("country is not null").select("country", F.explode("tags").alias("tag")).groupBy("country", "tag").agg(
        F.count(F.lit(1)).alias("cnt"))
    assert _rows(got) == _rows(expected)


def test_newer_deliveries_replace_earlier_ones_without_python_per_photo(spark, capsys):
    from tagatlas.streaming.current_counts import PHOTOS_SCHEMA, newest_deliveries, replaced_counts, replacing_deliveries
    schema = "photo_id long, received_at long, line_id long, country string, tags array<string>"
    earlier = spark.createDataFrame([(1, (5, 1, "A", ["x", "y"]), None), (2, (5, 2, "A", ["x"]), None)], PHOTOS_SCHEMA)
    batch = spark.createDataFrame([(1, 6, 3, "B", ["x"]), (1, 6, 4, "A", ["y", "y"]), (2, 4, 9, "B", ["z"]), (3, 1, 1, None, ["x"])], schema)
    changes = replaced_counts(replacing_deliveries(newest_deliveries(batch), earlier))
    assert sorted(map(tuple, changes.collect())) == [("A", "x", -1), ("A", "y", 1)]
    changes.explain()
    assert "Pandas" not in capsys.readouterr().out
