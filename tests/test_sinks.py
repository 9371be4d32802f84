"""Text sinks: line layout, write modes, sharded file layout; counts round trip."""

import glob
import os

import pytest

from tagatlas.operators.counting import word_count
from tagatlas.plans import text_queries as tq
from tagatlas.plans.count_queries import counts_round_trip, kv_text_sink, sharded_sorted_sink
from tagatlas.sources.text_files import read_lines, write_kv_text
from tests.helpers import tables_dir


def _files(path):
    return sorted(p for p in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(p) >= 0)


def _file_lines(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read().split("\n")[:-1]


def test_word_count_sample(spark):
    lines = spark.createDataFrame([("java java test",), ("java tt r 6",)], "line string")
    assert sorted(tuple(r) for r in word_count(lines).collect()) == [
        ("6", 1), ("java", 3), ("r", 1), ("test", 1), ("tt", 1)]


def test_kv_lines_and_modes(spark, scratch):
    df = spark.createDataFrame([("XY", "", 3), ("AB", "a+b", 10)], "country string, tag string, cnt bigint")
    out = os.path.join(scratch, "kv")
    write_kv_text(df, out, "country", ["tag", "cnt"])
    assert sorted(r["line"] for r in read_lines(spark, out).collect()) == ["AB\ta+b, 10", "XY\t, 3"]
    with pytest.raises(Exception):
        write_kv_text(df, out, "country", ["tag", "cnt"])
    write_kv_text(df.limit(1), out, "country", ["tag", "cnt"], mode="overwrite")
    assert read_lines(spark, out).count() == 1


def test_kv_text_sink_refuses_existing_folder(spark, scratch):
    out = os.path.join(scratch, "kv2")
    kv_text_sink(spark, tables_dir("sf0.01"), out)
    with pytest.raises(Exception):
        kv_text_sink(spark, tables_dir("sf0.01"), out)


def test_sharded_sink_layout(spark, scratch):
    out = os.path.join(scratch, "shards")
    result = sharded_sorted_sink(spark, tables_dir("sf0.01"), out, shards=3).collect()
    files = _files(out)
    assert 1 <= len(files) <= 3
    owner = {}
    for f in files:
        lines = _file_lines(f)
        keys = [(ln.split("\t")[0].encode(), -int(ln.rsplit(", ", 1)[1]), ln.split("\t", 1)[1].rsplit(", ", 1)[0].encode())
                for ln in lines]
        assert keys == sorted(keys)
        for ln in lines:
            assert owner.setdefault(ln.split("\t")[0], f) == f
    parts = spark.read.parquet(f"{tables_dir('sf0.01')}/tag_count_parts.parquet").count()
    assert len(result) == parts
    by_shard = {}
    for r in result:
        by_shard.setdefault(r["shard"], []).append((r["pos"], r["line"]))
    for f in files:
        shard = int(os.path.basename(f).split("-")[1])
        assert [ln for _, ln in sorted(by_shard[shard])] == _file_lines(f)


def test_word_count_job_fails_without_writing_on_existing_output(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("java java test\njava tt r 6")
    out = os.path.join(scratch, "out")
    got = sorted(tuple(r) for r in tq.word_count_job(spark, src, out).collect())
    assert got == [("6", 1), ("java", 3), ("r", 1), ("test", 1), ("tt", 1)]
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        tq.word_count_job(spark, src, out)
    assert sorted(os.listdir(out)) == before


def test_sharded_word_counts(spark, scratch):
    out = os.path.join(scratch, "words")
    rows = tq.word_count_sharded_report(spark, tables_dir("sf0.01"), out).collect()
    words = [r["word"] for r in rows]
    assert len(words) == len(set(words))
    assert len(_files(out)) <= 3
    for shard in {r["shard"] for r in rows}:
        ordered = [r["word"].encode() for r in sorted((r for r in rows if r["shard"] == shard), key=lambda r: r["pos"])]
        assert ordered == sorted(ordered)


def test_counts_round_trip_keeps_values_and_types(spark, scratch):
    # made-up counts with an empty tag and non-ASCII text
    df = spark.createDataFrame([("AB", "", 3), ("AB", "café", 2**40), ("zz", "x", 1), ("zz", "x", 1)],
                               "country string, tag string, cnt bigint")
    back = counts_round_trip(df, os.path.join(scratch, "c"))
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        counts_round_trip(df, os.path.join(scratch, "c"))
    assert counts_round_trip(df.limit(1), os.path.join(scratch, "c"), mode="overwrite").count() == 1


def _country_of(line):
    return line.split("\t")[0]


def test_top_tags_jobs_over_record_files(spark, scratch):
    from tagatlas.operators.ranking import top_k_per_group
    from tagatlas.plans import line_queries as lq
    d = tables_dir("sf0.01")
    lines = spark.read.parquet(f"{d}/photo_lines.parquet")
    boxes = spark.read.parquet(f"{d}/country_boxes.parquet")
    src = os.path.join(scratch, "records")
    lines.select("line").repartition(4).write.text(src)
    expected = sorted(tuple(r) for r in top_k_per_group(lq.line_tag_counts(lines, boxes), 5)
                      .select("country", "tag", "cnt", "rnk").collect())
    out = os.path.join(scratch, "report")
    write_kv_text(spark.createDataFrame([("old", "x", 1)], "country string, tag string, cnt bigint"),
                  out, "country", ["tag", "cnt"])
    got = lq.top_tags_job(spark, src, boxes, out, 5)
    assert sorted(tuple(r) for r in got.collect()) == expected
    files = _files(out)
    assert 1 <= len(files) <= 3
    owner = {}
    for f in files:
        per_country = {}
        for ln in _file_lines(f):
            assert owner.setdefault(_country_of(ln), f) == f
            per_country.setdefault(_country_of(ln), []).append(ln)
        for country, lns in per_country.items():
            ranked = [ln for ln in sorted((r for r in expected if r[0] == country), key=lambda r: r[3])]
            assert lns == [f"{c}\t{t}, {n}" for c, t, n, _ in ranked]
    counts = os.path.join(scratch, "counts")
    staged_out = os.path.join(scratch, "staged")
    staged = lq.top_tags_staged_job(spark, src, boxes, counts, staged_out, 5)
    assert sorted(tuple(r) for r in staged.collect()) == expected
    (only,) = _files(staged_out)
    keys = [(ln.split("\t")[0].encode(), -int(ln.rsplit(", ", 1)[1]), ln.split("\t", 1)[1].rsplit(", ", 1)[0].encode())
            for ln in _file_lines(only)]
    assert keys == sorted(keys)
    with pytest.raises(Exception):
        lq.top_tags_staged_job(spark, src, boxes, counts, staged_out, 5)
