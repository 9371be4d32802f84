"""Reading a folder of Parquet tables, one ``<name>.parquet`` per table, and staging tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagatlas.session import fresh_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then neither repeat its work nor depend on executors that may
    be lost, and the optimizer knows the table's size when it picks joins.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
