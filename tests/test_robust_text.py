"""Texts and tables that are hard on parsing, reports, summaries and samples; all rows are made up."""

import time

from pyspark.sql import functions as F

from tagatlas.functions.parsing import parse_decimal
from tagatlas.functions.splitting import split_words
from tagatlas.operators.classify import TagCountryModel
from tagatlas.operators.sketches import bernoulli_sample, frequent_items
from tagatlas.plans.line_queries import judge_lines
from tagatlas.plans.text_queries import read_word_counts, write_word_counts

LINE_ENDS = ["a\u0085b", "c d", "e "]


def test_words_with_unicode_line_ends_survive_the_report(spark, scratch):
    lines = spark.createDataFrame([(" ".join(LINE_ENDS),)], "line string")
    write_word_counts(lines, f"{scratch}/words")
    assert sorted(map(tuple, read_word_counts(spark, f"{scratch}/words").collect())) == sorted((w, 1) for w in LINE_ENDS)


def test_long_runs_of_spaces_split_in_linear_time(spark):
    df = spark.createDataFrame([("a" + " " * 200_000 + "b",)], "line string")
    began = time.monotonic()
    assert df.select(split_words("line")).first()[0] == ["a", "b"]
    assert time.monotonic() - began < 15


def test_number_before_a_unicode_line_end_is_rejected(spark):
    df = spark.createDataFrame([("12\u0085",), ("12",)], "v string")
    assert [r[0] for r in df.select(parse_decimal("v")).collect()] == [None, 12.0]
    fields = ["1", "u", "", "", "0", "", "", "", "t", "", "12\u0085", "5", "1", *["x"] * 9, "0"]
    line = spark.createDataFrame([(1, "f", "\t".join(fields))], "line_id long, source_file string, line string")
    assert judge_lines(line).first()["reason"] == "bad_coordinate"


def test_equally_common_items_stay_in_a_full_summary(spark):
    df = spark.range(3000).select(F.lit("XX").alias("country"), F.col("id").cast("string").alias("tag")).coalesce(1)
    found = frequent_items(df, "tag", ("country",), capacity=1000).collect()
    assert len(found) == 1000
    assert all(r["cnt"] <= 1 <= r["cnt"] + r["slack"] for r in found)


def test_sample_does_not_depend_on_how_files_are_split(spark, scratch):
    spark.range(50_000).write.option("parquet.block.size", 20_000).parquet(f"{scratch}/t")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    kept = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        kept.append(sorted(r[0] for r in bernoulli_sample(spark.read.parquet(f"{scratch}/t"), 0.1, 3).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert kept[0] == kept[1]
    assert 4500 < len(kept[0]) < 5500


def test_model_without_countries_predicts_nothing(spark):
    labelled = spark.createDataFrame([], "country string, country_id int, user_tags string")
    records = spark.createDataFrame([(1, "a,b")], "photo_id long, user_tags string")
    assert TagCountryModel.fit(labelled).predict(records, "photo_id").collect() == []
