"""Shared pieces: arriving-file sources and running queries to their end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Process every file available now, then stop; pass e.g. {"processingTime": "1 minute"} to keep running.
CATCH_UP = {"availableNow": True}


def arriving_files(spark: SparkSession, source_dir: str, schema: StructType | str,
                   files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files as they land in ``source_dir``.

    Files are taken oldest first; ``files_per_batch`` caps how many files one
    micro-batch reads.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
