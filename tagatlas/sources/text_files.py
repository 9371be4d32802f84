"""Plain text in and out.

``read_lines`` reads files as one row per line (a line feed, a carriage
return, or both in that order end a line; blank lines are rows too).  The
writers print key/value rows as ``key<TAB>v1, v2`` lines, the layout of the
tag and word reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_FILE_PATTERN = "part-(\\d+)"


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """All lines of a file or of every file below a folder, as ``line``.

    Reports written by this module end their lines with a line feed only; read
    them with that ``line_sep``, so that a carriage return in a word stays.
    """
    return (spark.read.option("recursiveFileLookup", True).text(path, lineSep=line_sep)
                 .withColumnRenamed("value", "line"))


def kv_line(key: str, values: Sequence[str]) -> Column:
    """``key<TAB>v1, v2, ...``; nothing is quoted or escaped."""
    return F.concat_ws("\t", F.col(key).cast("string"),
                       F.concat_ws(", ", *[F.col(v).cast("string") for v in values]))


def write_kv_text(df: DataFrame, path: str, key: str, values: Sequence[str],
                  mode: str = "errorifexists") -> None:
    """Write one ``key<TAB>values`` line per row.

    The default mode fails when ``path`` exists; ``overwrite`` replaces it.
    """
    df.select(kv_line(key, values).alias("value")).write.mode(mode).text(path)


def write_sharded(df: DataFrame, path: str, key: str, values: Sequence[str], shards: int,
                  order_by: Sequence[Column | str] = (), mode: str = "errorifexists") -> None:
    """Write at most ``shards`` files: each key in one file, each file sorted.

    Rows are hash-partitioned on ``key`` into ``shards`` partitions, so every
    row of a key lands in the same file, then sorted within each partition by
    ``key`` and ``order_by``.  An empty partition writes no file.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    (df.repartition(shards, F.col(key))
       .sortWithinPartitions(F.col(key), *order_by)
       .select(kv_line(key, values).alias("value"))
       .write.mode(mode).text(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a sharded report with the shard number taken from the file name."""
    return (spark.read.text(path, lineSep="\n")
                 .select(F.regexp_extract(F.input_file_name(), SHARD_FILE_PATTERN, 1)
                          .cast("int").alias("shard"),
                         F.col("value").alias("line")))
