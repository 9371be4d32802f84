"""Control over how often expensive expressions run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_evaluated_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add column ``name`` = ``expr``, computed once per row.

    The optimizer pushes filters below projections by copying the projected
    expression into the filter, so a later filter on a parsed field would
    repeat an expensive expression (a regex split of a long line, the search
    of candidate boxes) once per use.  A one-element generator is a boundary
    that filters are not pushed through: the value is computed once and
    reused.  Rows are neither added nor lost.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def spread(df: DataFrame) -> DataFrame:
    """Use every task slot when a scan yields fewer partitions than there are slots.

    A small table in one Parquet row group reads as a single partition; for
    CPU-heavy parsing that leaves all but one core idle.  Large inputs already
    have more partitions than slots and pass through unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
