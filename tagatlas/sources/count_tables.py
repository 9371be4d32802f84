"""Saved (country, tag, cnt) tables: typed Parquet that later runs re-read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTS_SCHEMA = "country string, tag string, cnt bigint"


def save_counts(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed counts; by default fail when ``path`` exists."""
    (df.select(F.col("country").cast("string"), F.col("tag").cast("string"),
               F.col("cnt").cast("bigint"))
       .write.mode(mode).parquet(path))


def load_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved counts back with their own schema."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(path)
