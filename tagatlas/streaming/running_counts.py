"""Running word counts, (country, tag) counts and top tags over arriving lines.

Every micro-batch is counted by itself and written to a folder named by its
number; the table is the sum over these folders.  A micro-batch that runs again
after a failure holds the same lines and replaces its folder, so every line
counts once, and no totals are kept in memory or written anew.  A table belongs
to one checkpoint.

Each job comes as ``start_*``, which starts the query with any trigger (a
``processingTime`` trigger keeps it running as files land) and returns the
running query, and as a catch-up function that processes everything
available, stops, and returns the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagatlas.operators import geo
from tagatlas.operators.counting import merge_counts, word_count
from tagatlas.operators.ranking import top_k_per_group
from tagatlas.operators.tokens import explode_tags
from tagatlas.sources.batches import read_batches, write_batch
from tagatlas.sources.photo_records import usable_geotags
from tagatlas.streaming.common import CATCH_UP, arriving_files, run_until_caught_up

TEXT_LINE_SCHEMA = "line_id bigint, file_name string, line string"
PHOTO_LINE_SCHEMA = "line_id bigint, source_file string, received_at timestamp, line string"
WORD_COUNTS_SCHEMA = "word string, cnt bigint"
TAG_COUNTS_SCHEMA = "country string, tag string, cnt bigint"
RANKING_SCHEMA = "country string, tag string, cnt bigint, rnk int"


def located_line_tags(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """(country, tag) occurrences of usable, located record lines."""
    records = usable_geotags(lines, "line", finite=True).select("user_tags", "longitude", "latitude")
    located = geo.drop_unlocated(geo.reverse_geocode(records, regions))
    return explode_tags(located, "user_tags", keep=["country"])


def _tag_counts(lines: DataFrame, regions: DataFrame) -> DataFrame:
    return located_line_tags(lines, regions).groupBy("country", "tag").agg(F.count(F.lit(1)).alias("cnt"))


def read_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The word-count table as of its last micro-batch."""
    return merge_counts(read_batches(spark, table_path, WORD_COUNTS_SCHEMA), ["word"])


def read_tag_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The (country, tag) count table as of its last micro-batch."""
    return merge_counts(read_batches(spark, table_path, TAG_COUNTS_SCHEMA))


def start_word_counts(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                      files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping a word-count table current over text lines landing in ``source_dir``."""
    lines = arriving_files(spark, source_dir, TEXT_LINE_SCHEMA, files_per_batch)
    return (lines.writeStream.foreachBatch(lambda batch, number: write_batch(word_count(batch), table_path, number))
                 .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start())


def stream_word_counts(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Catch up on every available file, then return the word-count table."""
    run_until_caught_up(start_word_counts(spark, source_dir, table_path, checkpoint, files_per_batch))
    return read_word_counts(spark, table_path)


def start_tag_counts(spark: SparkSession, source_dir: str, regions: DataFrame, table_path: str,
                     checkpoint: str, files_per_batch: int | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start keeping a (country, tag) count table current over arriving record lines."""
    lines = arriving_files(spark, source_dir, PHOTO_LINE_SCHEMA, files_per_batch)
    return (lines.writeStream.foreachBatch(lambda batch, number: write_batch(_tag_counts(batch, regions), table_path, number))
                 .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start())


def stream_tag_counts(spark: SparkSession, source_dir: str, regions: DataFrame, table_path: str,
                      checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Catch up on every available file, then return the (country, tag) count table."""
    run_until_caught_up(start_tag_counts(spark, source_dir, regions, table_path, checkpoint, files_per_batch))
    return read_tag_counts(spark, table_path)


def start_top_tags(spark: SparkSession, source_dir: str, regions: DataFrame, table_path: str,
                   checkpoint: str, k: int = 5, files_per_batch: int | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the ``k`` most used tags of every country current.

    ``table_path`` holds two tables: ``counts`` (every pair's total) and
    ``ranking`` (the top ``k`` per country).  Only countries touched by a
    micro-batch are ranked again.
    """
    lines = arriving_files(spark, source_dir, PHOTO_LINE_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, number: int) -> None:
        write_batch(_tag_counts(batch, regions), f"{table_path}/counts", number)
        counts = read_batches(batch.sparkSession, f"{table_path}/counts", TAG_COUNTS_SCHEMA, "int")
        changed = counts.where(F.col("batch") == number).select("country").distinct()
        totals = merge_counts(counts.where(F.col("batch") <= number).join(changed, "country", "left_semi"))
        write_batch(top_k_per_group(totals, k).select("country", "tag", "cnt", "rnk"), f"{table_path}/ranking", number)

    return (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or CATCH_UP)).start())


def read_top_tags(spark: SparkSession, table_path: str) -> DataFrame:
    """The ranking of every country as of the last micro-batch that touched it."""
    rankings = read_batches(spark, f"{table_path}/ranking", RANKING_SCHEMA, "int")
    newest = Window.partitionBy("country").orderBy(F.desc("batch"))
    return rankings.withColumn("_age", F.rank().over(newest)).where("_age = 1").select("country", "tag", "cnt", "rnk")


def stream_top_tags(spark: SparkSession, source_dir: str, regions: DataFrame, table_path: str,
                    checkpoint: str, k: int = 5, files_per_batch: int | None = None) -> DataFrame:
    """Catch up on every available file, then return the ranking table."""
    run_until_caught_up(start_top_tags(spark, source_dir, regions, table_path, checkpoint, k, files_per_batch))
    return read_top_tags(spark, table_path)
