"""Tag counts per (upload day, country, tag), each day closed once it is settled.

A line belongs to the UTC day of its upload time.  Day D closes when the
arrival clock (the latest ``received_at`` seen) passes the end of D plus 48
hours; a line received after that is late and is set aside instead of
counted.  Every micro-batch writes its own counts, late lines, clock and the
totals of the days that it closes, each to a folder named by its number, and
reads only those of earlier ones.  One that runs again writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagatlas.functions.evaluation import with_evaluated_once
from tagatlas.functions.parsing import parse_integer
from tagatlas.operators import geo
from tagatlas.operators.counting import merge_counts
from tagatlas.operators.tokens import explode_tags
from tagatlas.sources.batches import read_batches, write_batch
from tagatlas.sources.photo_records import field, usable_geotags, with_fields
from tagatlas.streaming.common import CATCH_UP, arriving_files, run_until_caught_up
from tagatlas.streaming.running_counts import PHOTO_LINE_SCHEMA

SETTLE_SECONDS = 48 * 3600
DAY_SECONDS = 86400
DAILY_SCHEMA = "day date, country string, tag string, cnt bigint"
CLOCK_SCHEMA = "clock timestamp"
LATE_SCHEMA = "line_id bigint, source_file string, received_at timestamp, day date, line string"


def upload_day(lines: DataFrame) -> DataFrame:
    """Add ``day`` (UTC date of field 5, whole seconds) and ``close_at``; drop other lines."""
    secs = parse_integer(field(F.col("_fields"), "date_uploaded"))
    days = F.floor(secs / F.lit(DAY_SECONDS)).try_cast("int")
    return (with_evaluated_once(with_fields(lines), days, "_days").drop("_fields")
                 .where(F.col("_days").isNotNull())
                 .withColumn("day", F.date_from_unix_date("_days"))
                 .withColumn("close_at", F.timestamp_seconds(
                     (F.col("_days").cast("bigint") + 1) * DAY_SECONDS + SETTLE_SECONDS))
                 .drop("_days"))


def daily_tag_counts(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """(day, country, tag, cnt) of located lines with a usable location and upload day."""
    dated = upload_day(lines)
    records = usable_geotags(dated, "line", keep=("day",), finite=True)
    located = geo.drop_unlocated(geo.reverse_geocode(records.select("day", "user_tags", "longitude", "latitude"),
                                                     regions))
    return (explode_tags(located, "user_tags", keep=["day", "country"])
            .groupBy("day", "country", "tag").agg(F.count(F.lit(1)).alias("cnt")))


def start_daily_counts(spark: SparkSession, source_dir: str, regions: DataFrame, table_path: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the daily job over files landing in ``source_dir``; returns the running query."""
    stream = arriving_files(spark, source_dir, PHOTO_LINE_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession

        def passed(upto: int, close_at: Column) -> Column:
            """Whether the arrival clock had passed ``close_at`` after the micro-batch ``upto``."""
            clocks = read_batches(session, f"{table_path}/clock", CLOCK_SCHEMA, "int").where(F.col("batch") <= upto)
            return F.coalesce(close_at < F.lit(clocks.agg(F.max("clock")).first()[0]), F.lit(False))
        write_batch(batch.agg(F.max("received_at").alias("clock")), f"{table_path}/clock", number)

        dated = upload_day(batch)
        late = (F.col("received_at") > F.col("close_at")) | passed(number - 1, F.col("close_at"))
        write_batch(dated.where(late).select("line_id", "source_file", "received_at", "day", "line"), f"{table_path}/late", number)
        write_batch(daily_tag_counts(dated.where(~late).drop("day", "close_at"), regions), f"{table_path}/counts", number)

        close_at = F.timestamp_seconds((F.unix_date("day").cast("bigint") + 1) * DAY_SECONDS + SETTLE_SECONDS)
        counts = read_batches(session, f"{table_path}/counts", DAILY_SCHEMA, "int").where(F.col("batch") <= number)
        closing = counts.where(passed(number, close_at) & ~passed(number - 1, close_at))
        write_batch(merge_counts(closing, ["day", "country", "tag"]), f"{table_path}/closed", number)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or CATCH_UP)).start())


def stream_daily_counts(spark: SparkSession, source_dir: str, regions: DataFrame, table_path: str,
                        checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Catch up on every available file; returns closed plus still-open day counts."""
    run_until_caught_up(start_daily_counts(spark, source_dir, regions, table_path, checkpoint, files_per_batch))
    return read_daily_counts(spark, table_path)


def read_daily_counts(spark: SparkSession, table_path: str, include_open: bool = True) -> DataFrame:
    """Counts of closed days, plus those of days still open when asked."""
    if not include_open:
        return read_batches(spark, f"{table_path}/closed", DAILY_SCHEMA).drop("batch")
    return merge_counts(read_batches(spark, f"{table_path}/counts", DAILY_SCHEMA), ["day", "country", "tag"])


def read_late_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Lines set aside because their day had closed when they arrived."""
    return read_batches(spark, f"{table_path}/late", LATE_SCHEMA).drop("batch")
