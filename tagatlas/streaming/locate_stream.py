"""Located-records table appended from arriving photo lines, exactly once.

Two streaming queries read the same arriving files: one appends readable
records with their country (partitioned by country), the other appends
rejected lines with their reason.  Both use Spark's file sink, whose commit
log makes every micro-batch land exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagatlas.operators import geo
from tagatlas.sources.photo_records import quarantine, usable_geotags
from tagatlas.streaming.common import CATCH_UP, arriving_files, run_until_caught_up
from tagatlas.streaming.running_counts import PHOTO_LINE_SCHEMA

LOCATED_STREAM_SCHEMA = ("line_id bigint, photo_id bigint, user_tags string, longitude double, "
                         "latitude double, country_id int, country string")
QUARANTINE_STREAM_SCHEMA = "line_id bigint, source_file string, reason string, line string"


def start_located_lines(spark: SparkSession, source_dir: str, regions: DataFrame, located_path: str,
                        quarantine_path: str, checkpoint: str, files_per_batch: int | None = None,
                        trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start appending readable arriving lines with their country, and rejected lines aside.

    Returns the two running queries (located records, quarantine).
    """
    lines = arriving_files(spark, source_dir, PHOTO_LINE_SCHEMA, files_per_batch)
    records = usable_geotags(lines, "line", keep=("line_id",), finite=False)
    located = geo.reverse_geocode(records, regions).select(
        "line_id", "photo_id", "user_tags", "longitude", "latitude", "country_id", "country")
    rejected = quarantine(lines, "line", keep=("line_id", "source_file", "line")).select(
        "line_id", "source_file", "reason", "line")
    q1 = (located.writeStream.format("parquet").partitionBy("country")
                 .option("checkpointLocation", f"{checkpoint}/located")
                 .trigger(**(trigger or CATCH_UP)).start(located_path))
    q2 = (rejected.writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint}/quarantine")
                  .trigger(**(trigger or CATCH_UP)).start(quarantine_path))
    return q1, q2


def stream_located_lines(spark: SparkSession, source_dir: str, regions: DataFrame, located_path: str,
                         quarantine_path: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Catch up on every available file, then return the located table."""
    for query in start_located_lines(spark, source_dir, regions, located_path, quarantine_path,
                                     checkpoint, files_per_batch):
        run_until_caught_up(query)
    return read_located(spark, located_path)


def read_located(spark: SparkSession, located_path: str) -> DataFrame:
    """The located table (committed files only), columns in their usual order."""
    return (spark.read.schema(LOCATED_STREAM_SCHEMA).parquet(located_path)
                 .select("line_id", "photo_id", "user_tags", "longitude", "latitude", "country", "country_id"))
