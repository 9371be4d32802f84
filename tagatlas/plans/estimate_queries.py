"""Approximate answers in bounded memory, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators import geo
from tagatlas.operators.counting import tag_counts
from tagatlas.operators.ranking import top_k_per_group
from tagatlas.operators.sketches import approx_distinct, bernoulli_sample, frequent_items
from tagatlas.operators.tokens import explode_tags, tokenize_words
from tagatlas.plans.photo_queries import DEFAULT_K, locate
from tagatlas.session import fresh_path
from tagatlas.sources.batches import read_batches, write_batch
from tagatlas.sources.tables import read_table

TOP_TAG_CAPACITY = 1000        # counters per country and task: error under 0.1% of a country's tags
WORD_CAPACITY = 20000          # counters per task: error under 0.005% of all words
HEAVY_SHARE = 0.001            # words reported: at least 0.1% of all words
SAMPLE_RATE = 0.1
SAMPLE_SEED = 20240601


def approx_distinct_users_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct owners per country (HyperLogLog++, 1% relative error)."""
    located = locate(read_table(spark, tables_dir, "photos"),
                     read_table(spark, tables_dir, "country_boxes"), ("user_id",))
    return approx_distinct(located, ["country"], "user_id", 0.01, "users_estimate")


def approx_top_tags_by_country(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                               capacity: int = TOP_TAG_CAPACITY) -> DataFrame:
    """Top ``k`` tags per country ranked by Misra-Gries estimates."""
    located = locate(read_table(spark, tables_dir, "photos"), read_table(spark, tables_dir, "country_boxes"))
    tags = explode_tags(located, "user_tags", keep=["country"])
    summary = frequent_items(tags, "tag", ["country"], capacity)
    ranked = top_k_per_group(summary.withColumnRenamed("cnt", "cnt_estimate"), k,
                             "country", "cnt_estimate", "tag")
    return ranked.select("country", "tag", "cnt_estimate", "rnk")


def heavy_hitters(df: DataFrame, item: str, share: float, capacity: int) -> DataFrame:
    """Items holding at least ``share`` of all occurrences, with upper-bound counts.

    Every item at or above the share is returned; an item is returned only
    if its upper bound reaches the share, so its exact count is at least
    the share minus the summary's error bound.
    """
    # bounded (capacity counters per task); saved so the scalars and the rows come from one pass
    summary = frequent_items(df, item, (), capacity).checkpoint(eager=True)
    bound = summary.select("slack", "total").limit(1).collect()
    if not bound:
        return summary.select(item, F.col("cnt").alias("cnt_estimate")).limit(0)
    slack, total = bound[0]["slack"], bound[0]["total"]
    est = F.col("cnt") + F.lit(slack)
    return summary.where(est >= F.lit(share * total)).select(item, est.cast("bigint").alias("cnt_estimate"))


def approx_word_frequency(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE,
                          capacity: int = WORD_CAPACITY) -> DataFrame:
    """Heavy-hitter words of all text lines with approximate counts."""
    words = tokenize_words(read_table(spark, tables_dir, "text_lines"), "line")
    return heavy_hitters(words, "word", share, capacity)


def sampled_tag_counts(spark: SparkSession, tables_dir: str, rate: float = SAMPLE_RATE,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    """(country, tag) counts estimated from a repeatable Bernoulli sample of records."""
    photos = bernoulli_sample(read_table(spark, tables_dir, "photos"), rate, seed).select(
        "user_tags", "longitude", "latitude")
    located = geo.drop_unlocated(geo.reverse_geocode(photos, read_table(spark, tables_dir, "country_boxes")))
    counts = tag_counts(explode_tags(located, "user_tags", keep=["country"]))
    return counts.select("country", "tag", (F.col("cnt") / F.lit(rate)).alias("cnt_estimate"))


# ---------------------------------------------------------------- owners over any range of days

#: Base-2 logarithm of a summary's registers: an error of about 1.6%.
OWNER_SKETCH_SIZE = 12
OWNER_DAYS_SCHEMA = "country string, day date, owners binary"


def owner_days(photos: DataFrame, regions: DataFrame) -> DataFrame:
    """One small summary of the owners per country and UTC upload day."""
    dated = locate(photos.where(F.col("date_uploaded").rlike("^[+-]?[0-9]+$")), regions, ("user_id", "date_uploaded"))
    day = F.date_from_unix_date(F.floor(F.col("date_uploaded").try_cast("bigint") / 86400).try_cast("int"))
    return (dated.select("country", "user_id", day.alias("day")).where("day is not null")
            .groupBy("country", "day").agg(F.hll_sketch_agg("user_id", OWNER_SKETCH_SIZE).alias("owners")))


def add_owner_days(photos: DataFrame, regions: DataFrame, path: str, batch_id: str) -> None:
    """Save the summaries of a batch of photo records; earlier batches stay as they are, also where days overlap."""
    write_batch(owner_days(photos, regions), path, batch_id)


def owners_between(spark: SparkSession, path: str, first_day: str | Column, last_day: str | Column,
                   per: tuple[Column, ...] = ()) -> DataFrame:
    """Estimated distinct owners per country (and ``per``) in a range of days, from the saved summaries alone.

    An owner active on many of the days counts once.
    """
    days = read_batches(spark, path, OWNER_DAYS_SCHEMA).where(F.col("day").between(first_day, last_day))
    return days.groupBy("country", *per).agg(F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("users_estimate"))


def owners_by_year(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Estimated distinct photo owners per country and upload year, answered from daily summaries."""
    path = path or fresh_path(spark, "owner-days")
    add_owner_days(read_table(spark, tables_dir, "photos"), read_table(spark, tables_dir, "country_boxes"), path, "photos")
    return owners_between(spark, path, F.to_date(F.lit("0001-01-01")), F.to_date(F.lit("9999-12-31")), (F.year("day").alias("year"),))
