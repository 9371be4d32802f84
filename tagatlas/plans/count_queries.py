"""Queries over saved partial (country, tag) counts.

``tag_count_parts`` stacks count tables saved by earlier batch runs, one per
day; the same pair appears on many days and a batch may have been saved
twice.  Codes and tags compare verbatim, and codes missing from the box
table are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators import geo
from tagatlas.operators.counting import merge_counts as merge
from tagatlas.operators.ranking import top_k_per_group, with_group_position, with_position
from tagatlas.plans.photo_queries import located_tag_counts
from tagatlas.plans.reference_sql import LOCATED_TAGS_CTE, top_k_sql
from tagatlas.sources.batches import batch_fingerprint, has_batch, read_batches, write_batch
from tagatlas.sources.count_tables import COUNTS_SCHEMA, load_counts, save_counts
from tagatlas.session import fresh_path
from tagatlas.sources.tables import read_table
from tagatlas.sources.text_files import read_lines, read_shards, write_kv_text, write_sharded

DEFAULT_SAVED_K = 10
SINK_SHARDS = 3


def _parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tag_count_parts")


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact totals per (country, tag) over every saved partial count."""
    return merge(_parts(spark, tables_dir))


MERGED_PARTS_CTE = ("merged AS (SELECT country, tag, CAST(sum(cnt) AS BIGINT) AS cnt "
                    "FROM tag_count_parts GROUP BY country, tag)")
MERGE_COUNTS_SQL = f"WITH {MERGED_PARTS_CTE} SELECT country, tag, cnt FROM merged"


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged counts with their 1-based place in (country, tag) byte order."""
    ordered = with_position(merge(_parts(spark, tables_dir)), ["country", "tag"], "pos")
    return ordered.select("pos", "country", "tag", "cnt")


SORT_BY_KEY_SQL = f"""
WITH {MERGED_PARTS_CTE}
SELECT row_number() OVER (ORDER BY country, tag) AS pos, country, tag, cnt FROM merged
"""


def top_tags_from_saved_counts(spark: SparkSession, tables_dir: str, k: int = DEFAULT_SAVED_K) -> DataFrame:
    """The ``k`` highest merged counts per country, without reading photo records."""
    return top_k_per_group(merge(_parts(spark, tables_dir)), k).select("country", "tag", "cnt", "rnk")


TOP_TAGS_FROM_SAVED_COUNTS_SQL = f"WITH {MERGED_PARTS_CTE} {top_k_sql('merged', DEFAULT_SAVED_K)}"


def counts_round_trip(counts: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Save typed counts at ``path`` and read them back with their own schema."""
    save_counts(counts, path, mode)
    return load_counts(counts.sparkSession, path)


def counts_checkpoint(spark: SparkSession, tables_dir: str, path: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """``tag_count_parts`` counts saved at ``path`` and read back unchanged."""
    path = path or fresh_path(spark, "counts")
    return counts_round_trip(_parts(spark, tables_dir).select("country", "tag", "cnt"), path, mode)


COUNTS_CHECKPOINT_SQL = "SELECT country, tag, cnt FROM tag_count_parts"


def kv_text_sink(spark: SparkSession, tables_dir: str, path: str | None = None,
                 mode: str = "errorifexists") -> DataFrame:
    """Write ``country<TAB>tag, cnt`` per row of ``tag_count_parts``; return the lines read back."""
    path = path or fresh_path(spark, "kv-text")
    write_kv_text(_parts(spark, tables_dir), path, "country", ["tag", "cnt"], mode)
    return read_lines(spark, path, line_sep="\n")


KV_TEXT_SINK_SQL = "SELECT country || chr(9) || tag || ', ' || CAST(cnt AS VARCHAR) AS line FROM tag_count_parts"

LINE_PATTERN = "(?s)^([^\\t]*)\\t(.*), (-?[0-9]+)\\z"


def parse_count_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``country<TAB>tag, cnt`` lines back to typed columns."""
    return lines.select(
        "*", F.regexp_extract(line, LINE_PATTERN, 1).alias("country"),
        F.regexp_extract(line, LINE_PATTERN, 2).alias("tag"),
        F.regexp_extract(line, LINE_PATTERN, 3).cast("bigint").alias("cnt"))


def sharded_sorted_sink(spark: SparkSession, tables_dir: str, path: str | None = None,
                        shards: int = SINK_SHARDS, mode: str = "errorifexists") -> DataFrame:
    """Write ``tag_count_parts`` as at most ``shards`` files keyed by country.

    Each file is ordered by country, then count descending, then tag.  The
    result lists every written line with its shard and 1-based line number.
    """
    path = path or fresh_path(spark, "sharded")
    write_sharded(_parts(spark, tables_dir), path, "country", ["tag", "cnt"], shards,
                  order_by=[F.col("cnt").desc(), F.col("tag")], mode=mode)
    lines = parse_count_lines(read_shards(spark, path))
    ordered = with_group_position(lines, "shard", [F.col("country"), F.col("cnt").desc(), F.col("tag")])
    return ordered.select("shard", "pos", "line")


def region_lookup(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """``tag_count_parts`` rows with the id and box of their country code, or nulls."""
    return geo.region_lookup(_parts(spark, tables_dir), read_table(spark, tables_dir, "country_boxes"),
                             strict=strict)


REGION_LOOKUP_SQL = """
SELECT p.batch_day, p.country, p.tag, p.cnt, b.country_id, b.min_lon, b.min_lat, b.max_lon,
       b.max_lat, b.centre_lon, b.centre_lat
FROM tag_count_parts p LEFT JOIN country_boxes b ON p.country = b.country
"""

# ---------------------------------------------------------------- saved totals that batches are added to

#: What tells one delivery of photo records from another.
PHOTO_IDENTITY = ["photo_id", "user_id", "date_uploaded", "user_tags", "longitude", "latitude"]


def saved_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The (country, tag) totals over all batches saved at ``table_path``."""
    return merge(read_batches(spark, table_path, COUNTS_SCHEMA))


def add_counts(batch_counts: DataFrame, table_path: str, batch_id: str) -> DataFrame:
    """Add ``batch_counts`` to the saved totals, unless ``batch_id`` is there already; returns the totals."""
    spark = batch_counts.sparkSession
    if not has_batch(spark, table_path, batch_id, COUNTS_SCHEMA):
        write_batch(batch_counts.select("country", "tag", "cnt"), table_path, batch_id)
    return saved_totals(spark, table_path)


def add_photo_batch(photos: DataFrame, regions: DataFrame, table_path: str, batch_id: str | None = None) -> DataFrame:
    """Add the tag counts of a batch of photo records to the saved totals.

    Without a ``batch_id`` a batch is known by its records, so the same records
    are added once, and other records always, even if their counts are equal.
    """
    batch_id = batch_id or f"photos-{batch_fingerprint(photos.select(*PHOTO_IDENTITY))}"
    return add_counts(located_tag_counts(photos, regions), table_path, batch_id)


def tag_counts_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Saved totals from ``tag_count_parts``, then the located photo records added in."""
    table_path = table_path or fresh_path(spark, "tag-totals")
    add_counts(merge(_parts(spark, tables_dir)), table_path, "saved-parts")
    return add_photo_batch(read_table(spark, tables_dir, "photos"), read_table(spark, tables_dir, "country_boxes"), table_path)


TAG_COUNTS_UPSERT_SQL = f"""
WITH {LOCATED_TAGS_CTE}, {MERGED_PARTS_CTE}
SELECT country, tag, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT country, tag, cnt FROM merged UNION ALL SELECT country, tag, cnt FROM tag_totals)
GROUP BY country, tag
"""
