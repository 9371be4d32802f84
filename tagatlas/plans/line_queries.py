"""Queries and jobs over raw photo record lines as they land.

``photo_lines`` holds one row per delivered line (``line_id``,
``source_file``, ``received_at``, ``line``).  Lines are cut at tabs with
trailing empty fields dropped; see ``tagatlas.sources.photo_records`` for
the field rules and the reasons a line is rejected.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.evaluation import spread, with_evaluated_once
from tagatlas.functions.parsing import parse_decimal, parse_integer
from tagatlas.operators import geo
from tagatlas.operators.counting import tag_counts
from tagatlas.operators.ranking import rank_rows, top_k_per_group
from tagatlas.operators.tokens import explode_tags
from tagatlas.plans.count_queries import parse_count_lines
from tagatlas.plans.reference_sql import (
    LINE_FIELDS_CTE, DECIMAL_RE, decimal_sql, integer_sql, split_tags_sql, strip_sql, top_k_sql,
)
from tagatlas.session import fresh_path
from tagatlas.sources.batches import batch_fingerprint, read_batches, write_batch
from tagatlas.sources.count_tables import load_counts, save_counts
from tagatlas.sources.photo_records import (
    PHOTO_FIELDS, field, parse_photo_lines, rejection_reason, require_all_readable, usable_geotags,
    with_fields,
)
from tagatlas.sources.tables import read_table
from tagatlas.sources.text_files import read_lines, write_sharded

DEFAULT_K = 5
JOB_SHARDS = 3

LOCATED_SCHEMA = ("line_id bigint, photo_id bigint, user_id string, user_tags string, "
                  "longitude double, latitude double, country string, country_id int")
LOCATED_COLUMNS = ["line_id", "photo_id", "user_id", "user_tags", "longitude", "latitude",
                   "country", "country_id"]
QUARANTINE_SCHEMA = "line_id bigint, source_file string, reason string, line string"
PHOTO_TABLE_SCHEMA = ("photo_id bigint, user_id string, user_tags string, longitude double, "
                      "latitude double, received_at timestamp, line_id bigint")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "photo_lines"))


def _regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_boxes")


def photo_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as the 23 typed positional fields, with its ``line_id``."""
    return parse_photo_lines(_lines(spark, tables_dir), "line", keep=("line_id",))


def photo_line_quarantine(spark: SparkSession, tables_dir: str, located_path: str | None = None,
                          quarantine_path: str | None = None, strict: bool = False) -> DataFrame:
    """Load the readable lines, set the others aside in a quarantine table, and list those with their reason.

    With ``strict`` a rejected line fails the load and nothing is written.
    """
    located_path = located_path or fresh_path(spark, "located")
    quarantine_path = quarantine_path or fresh_path(spark, "quarantine")
    load_photo_lines(_lines(spark, tables_dir), _regions(spark, tables_dir), located_path, quarantine_path, strict)
    return read_rejected(spark, located_path, quarantine_path).select("line_id", "source_file", "reason")


def readable_located(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Accepted lines as located records (country null when no box contains them)."""
    records = usable_geotags(lines, "line", keep=("line_id",), finite=False, extra=("user_id",))
    return geo.reverse_geocode(records, regions).select(
        "line_id", "photo_id", "user_id", "user_tags", "longitude", "latitude", "country", "country_id")


def _newest_loads(spark: SparkSession, located_path: str, quarantine_path: str) -> DataFrame:
    """Each line's outcome in the last load that held it: a struct ``located`` or a struct ``rejected``."""
    located = read_batches(spark, located_path, LOCATED_SCHEMA)
    rejected = read_batches(spark, quarantine_path, QUARANTINE_SCHEMA)
    good, bad = F.struct(*LOCATED_COLUMNS), F.struct("line_id", "source_file", "reason", "line")
    outcomes = located.select("line_id", "batch", good.alias("located")).unionByName(
        rejected.select("line_id", "batch", bad.alias("rejected")), allowMissingColumns=True)
    return outcomes.groupBy("line_id").agg(F.max_by(F.struct("located", "rejected"), "batch").alias("last")).select("last.*")


def read_located(spark: SparkSession, located_path: str, quarantine_path: str) -> DataFrame:
    """The located-records table, with each line as last loaded."""
    return _newest_loads(spark, located_path, quarantine_path).where("located is not null").select("located.*")


def read_rejected(spark: SparkSession, located_path: str, quarantine_path: str) -> DataFrame:
    """The quarantine table, with each line as last loaded."""
    return _newest_loads(spark, located_path, quarantine_path).where("rejected is not null").select("rejected.*")


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every line judged once: its rejection reason and what each outcome needs.

    Accepted lines (no reason) carry the parsed fields of a located record;
    rejected lines carry their raw text.  The line is split a single time.
    """
    fields = F.col("_fields")
    judged = with_evaluated_once(with_fields(lines), rejection_reason(F.col("line"), fields), "reason")
    ok = F.col("reason").isNull()
    return judged.select(
        "line_id", "source_file", "reason",
        F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, parse_integer(field(fields, "photo_id"))).alias("photo_id"),
        F.when(ok, field(fields, "user_id")).alias("user_id"),
        F.when(ok, field(fields, "user_tags")).alias("user_tags"),
        F.when(ok, parse_decimal(field(fields, "longitude"))).alias("longitude"),
        F.when(ok, parse_decimal(field(fields, "latitude"))).alias("latitude"))


def load_photo_lines(lines: DataFrame, regions: DataFrame, located_path: str,
                     quarantine_path: str, strict: bool = False) -> DataFrame:
    """Load raw lines into a located-records table and a quarantine table.

    Every load writes its own batch, partitioned by country where located.
    Of a line that is loaded again only the last load counts.
    With ``strict`` the whole load fails at the first rejected line and
    nothing is written.  Each line is parsed once; the judged lines (narrow
    columns, raw text only for rejected ones) are kept for both writes.
    Returns the current located table.
    """
    spark = lines.sparkSession
    if strict:
        lines = require_all_readable(lines)
    judged = judge_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex}"  # names in the order of the loads
    try:
        bad = judged.where(F.col("reason").isNotNull()).select("line_id", "source_file", "reason", "line")
        good = judged.where(F.col("reason").isNull()).select(
            "line_id", "photo_id", "user_id", "user_tags", "longitude", "latitude")
        write_batch(bad, quarantine_path, load)
        located = geo.reverse_geocode(good, regions).select(*LOCATED_COLUMNS)
        # a hot country is still written by several tasks
        write_batch(located.hint("rebalance", "country"), located_path, load, partition_by=("country",))
    finally:
        judged.unpersist()
    return read_located(spark, located_path, quarantine_path)


def locate_photo_lines(spark: SparkSession, tables_dir: str, located_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """``photo_lines`` loaded into located and quarantine tables; returns the located one."""
    located_path = located_path or fresh_path(spark, "located")
    quarantine_path = quarantine_path or fresh_path(spark, "quarantine")
    return load_photo_lines(_lines(spark, tables_dir), _regions(spark, tables_dir),
                            located_path, quarantine_path).select(*LOCATED_COLUMNS)


# ---------------------------------------------------------------- latest delivery per photo id

def deliveries(lines: DataFrame) -> DataFrame:
    """Lines with an integer photo id as (photo_id, fields..., received_at, line_id)."""
    fields = F.col("_fields")
    parsed = with_fields(lines).select(
        F.size(fields).alias("_n"),
        parse_integer(field(fields, "photo_id")).alias("photo_id"),
        field(fields, "user_id").alias("user_id"),
        field(fields, "user_tags").alias("user_tags"),
        parse_decimal(field(fields, "longitude")).alias("longitude"),
        parse_decimal(field(fields, "latitude")).alias("latitude"),
        "received_at", "line_id")
    return parsed.where((F.col("_n") >= 12) & F.col("photo_id").isNotNull()).drop("_n")


def keep_latest(rows: DataFrame) -> DataFrame:
    """One row per photo id: the latest by ``received_at``, ties to the larger ``line_id``.

    A max over a struct led by the ordering fields, so partial aggregation
    keeps even a hot photo id to one row per task before the shuffle.
    """
    latest = F.max(F.struct("received_at", "line_id", "user_id", "user_tags", "longitude", "latitude"))
    return (rows.groupBy("photo_id").agg(latest.alias("_l"))
                .select("photo_id", "_l.user_id", "_l.user_tags", "_l.longitude", "_l.latitude",
                        "_l.received_at", "_l.line_id"))


def upsert_photo_batch(lines: DataFrame, table_path: str, batch_id: str | None = None) -> DataFrame:
    """Merge a batch of delivered lines into the photo table keyed by photo id; returns the table.

    Only the batch is written, its latest delivery of each photo.
    """
    batch_id = batch_id or batch_fingerprint(lines.select("line_id", "line"))
    write_batch(keep_latest(deliveries(lines)), table_path, batch_id)
    return keep_latest(read_batches(lines.sparkSession, table_path, PHOTO_TABLE_SCHEMA))


def photo_table_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """``photo_lines`` merged into the photo table at ``table_path``; returns it."""
    return upsert_photo_batch(_lines(spark, tables_dir), table_path or fresh_path(spark, "photo-table"))


PHOTO_TABLE_UPSERT_SQL = f"""
WITH {LINE_FIELDS_CTE},
d AS (
  SELECT {integer_sql('x[1]')} AS photo_id, x[2] AS user_id, x[9] AS user_tags,
         {decimal_sql('x[11]')} AS longitude, {decimal_sql('x[12]')} AS latitude, received_at, line_id
  FROM fielded WHERE len(x) >= 12)
SELECT photo_id, user_id, user_tags, longitude, latitude, received_at, line_id FROM d
WHERE photo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY received_at DESC, line_id DESC) = 1
"""

_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER"}


def _typed_field_sql(i: int, name: str, type_name: str) -> str:
    x = f"x[{i + 1}]"
    if type_name == "string":
        return f"{x} AS {name}"
    if type_name == "double":
        return f"{decimal_sql(x)} AS {name}"
    return f"{integer_sql(x, _SQL_TYPES[type_name])} AS {name}"


PHOTO_SCAN_SQL = (f"WITH {LINE_FIELDS_CTE} SELECT line_id, "
                  + ", ".join(_typed_field_sql(i, n, t) for i, (n, t) in enumerate(PHOTO_FIELDS))
                  + " FROM fielded")

_DECIMAL_OK = "regexp_matches({}, '" + DECIMAL_RE + "')"
PHOTO_LINE_QUARANTINE_SQL = f"""
WITH {LINE_FIELDS_CTE}
SELECT line_id, source_file,
       CASE WHEN len(x) < 12 THEN 'too_few_fields'
            WHEN x[11] = '' OR x[12] = '' THEN 'missing_coordinate'
            WHEN NOT {_DECIMAL_OK.format(strip_sql('x[11]'))} OR NOT {_DECIMAL_OK.format(strip_sql('x[12]'))}
            THEN 'bad_coordinate' END AS reason
FROM fielded WHERE reason IS NOT NULL
"""

# Lines usable for tag counting: finite coordinates, then the winning box.
LINE_LOCATED_CTE = f"""
{LINE_FIELDS_CTE},
parsed AS (
  SELECT line_id, {integer_sql('x[1]')} AS photo_id, x[2] AS user_id, x[9] AS user_tags,
         {decimal_sql('x[11]')} AS longitude, {decimal_sql('x[12]')} AS latitude
  FROM fielded WHERE len(x) >= 12),
readable AS (SELECT * FROM parsed WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
line_candidates AS (
  SELECT r.line_id, b.country, b.country_id,
         sqrt((b.centre_lat - r.latitude) * (b.centre_lat - r.latitude)
            + (b.centre_lon - r.longitude) * (b.centre_lon - r.longitude)) AS distance
  FROM readable r JOIN country_boxes b
    ON r.latitude BETWEEN b.min_lat AND b.max_lat AND r.longitude BETWEEN b.min_lon AND b.max_lon
  WHERE NOT isnan(r.latitude) AND NOT isnan(r.longitude)
  QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY distance, b.country_id) = 1),
line_located AS (SELECT r.*, c.country, c.country_id FROM readable r LEFT JOIN line_candidates c USING (line_id))
"""

LOCATE_PHOTO_LINES_SQL = f"""
WITH {LINE_LOCATED_CTE}
SELECT line_id, photo_id, user_id, user_tags, longitude, latitude, country, country_id FROM line_located
"""

LINE_TOP_TAGS_SQL = f"""
WITH {LINE_LOCATED_CTE},
line_tags AS (SELECT country, unnest({split_tags_sql('user_tags')}) AS tag
              FROM line_located WHERE country IS NOT NULL AND isfinite(longitude) AND isfinite(latitude)),
line_totals AS (SELECT country, tag, count(*) AS cnt FROM line_tags GROUP BY country, tag)
{top_k_sql('line_totals', DEFAULT_K)}
"""


# ---------------------------------------------------------------- top tags from raw lines

def line_tag_counts(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Exact (country, tag) counts from raw lines; unusable or unlocated lines skipped."""
    records = usable_geotags(lines, "line", finite=True)
    located = geo.drop_unlocated(geo.reverse_geocode(records.select("user_tags", "longitude", "latitude"),
                                                     regions))
    return tag_counts(explode_tags(located, "user_tags", keep=["country"]))


def write_top_tags(ranked: DataFrame, output_path: str, shards: int = JOB_SHARDS) -> None:
    """``country<TAB>tag, cnt`` lines in rank order, each country wholly in one file."""
    write_sharded(ranked, output_path, "country", ["tag", "cnt"], shards,
                  order_by=[F.col("rnk")], mode="overwrite")


def read_top_tags(spark: SparkSession, path: str) -> DataFrame:
    """A written top-tags report back as (country, tag, cnt, rnk)."""
    rows = parse_count_lines(read_lines(spark, path, line_sep="\n")).drop("line")
    return rank_rows(rows).select("country", "tag", "cnt", "rnk")


def top_tags_report(lines: DataFrame, regions: DataFrame, output_path: str, k: int = DEFAULT_K) -> DataFrame:
    """One pass from raw lines to the ``k`` most used tags per country, written as text.

    Replaces whatever is at ``output_path``; at most three files are written
    and each country lies wholly in one.  Returns the report read back.
    """
    ranked = top_k_per_group(line_tag_counts(lines, regions), k)
    write_top_tags(ranked, output_path)
    return read_top_tags(lines.sparkSession, output_path)


def top_tags_job(spark: SparkSession, input_path: str, regions: DataFrame, output_path: str,
                 k: int = DEFAULT_K) -> DataFrame:
    """Whole job: raw record files under ``input_path`` in, the top-tags report out."""
    return top_tags_report(read_lines(spark, input_path), regions, output_path, k)


def top_tags_from_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                        k: int = DEFAULT_K) -> DataFrame:
    """The one-pass top-tags job over every line of ``photo_lines``."""
    output_path = output_path or fresh_path(spark, "top-tags")
    return top_tags_report(_lines(spark, tables_dir), _regions(spark, tables_dir), output_path, k)


def staged_top_tags_report(lines: DataFrame, regions: DataFrame, counts_path: str,
                           output_path: str, k: int = DEFAULT_K,
                           counts_mode: str = "errorifexists") -> DataFrame:
    """Two stages: save every located (country, tag) count, then rank from the saved table.

    The count stage must finish before ranking starts; a failure there stops
    the job.  The saved table fails on an existing path unless ``counts_mode``
    says otherwise.  The report is one text file ordered by country, then
    count descending, then tag, replacing earlier output.
    """
    spark = lines.sparkSession
    save_counts(line_tag_counts(lines, regions), counts_path, mode=counts_mode)
    ranked = top_k_per_group(load_counts(spark, counts_path), k)
    write_sharded(ranked, output_path, "country", ["tag", "cnt"], 1,
                  order_by=[F.col("cnt").desc(), F.col("tag")], mode="overwrite")
    return read_top_tags(spark, output_path)


def top_tags_staged_job(spark: SparkSession, input_path: str, regions: DataFrame, counts_path: str,
                        output_path: str, k: int = DEFAULT_K, counts_mode: str = "errorifexists") -> DataFrame:
    """Whole two-stage job over raw record files under ``input_path``."""
    return staged_top_tags_report(read_lines(spark, input_path), regions, counts_path, output_path, k,
                                  counts_mode)


def top_tags_staged_from_lines(spark: SparkSession, tables_dir: str, counts_path: str | None = None,
                               output_path: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """The two-stage top-tags job over every line of ``photo_lines``."""
    counts_path = counts_path or fresh_path(spark, "tag-counts")
    output_path = output_path or fresh_path(spark, "top-tags")
    return staged_top_tags_report(_lines(spark, tables_dir), _regions(spark, tables_dir),
                                  counts_path, output_path, k)
