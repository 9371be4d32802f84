"""Tables that grow by batches: one Parquet folder per batch, combined when read.

Adding a batch writes only that batch.  A batch delivered again writes the same
folder again, so nothing counts twice, and a batch that fails on its way leaves
no files, so the table stays as it was.  What the table says now, such as a sum
or the newest row per key, is an ordinary aggregation over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet at ``path`` with ``schema``, or an empty table when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_batch(rows: DataFrame, path: str, batch: str | int, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows of ``batch`` (a name made of letters, digits and ``-``), replacing an earlier delivery of it."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch={batch}")


def has_batch(spark: SparkSession, path: str, batch: str, schema: str) -> bool:
    """Whether ``batch`` has been written whole; a failed write has no files yet."""
    return bool(read_or_empty(spark, f"{path}/batch={batch}", schema).inputFiles())


def read_batches(spark: SparkSession, path: str, schema: str, batch_type: str = "string") -> DataFrame:
    """The rows of all batches, with their ``batch``."""
    return read_or_empty(spark, path, f"{schema}, batch {batch_type}")


def batch_fingerprint(df: DataFrame) -> str:
    """An id for a batch from its content: row count and an order-free hash sum."""
    row = df.select(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{row['h'] or 0}"
