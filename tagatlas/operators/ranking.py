"""Top-k per group, ordering by composite keys and global row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.session import shared_dir

_ORDINAL_BITS = 33  # monotonically_increasing_id keeps the row ordinal in the low 33 bits


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str] | str = "country",
                    by: str = "cnt", tiebreak: str = "tag", rank: str = "rnk") -> DataFrame:
    """Keep the ``k`` rows with the largest ``by`` in each group.

    Ties go to the smaller ``tiebreak`` in UTF-8 byte order, and ranks run
    1..min(k, group size) without gaps.  ``k`` is a literal in the plan, so
    Spark limits every group on the map side before the shuffle (at most
    ``k`` rows per group leave each task) and hot groups stay cheap.
    """
    group = [group] if isinstance(group, str) else list(group)
    if k <= 0:
        return df.withColumn(rank, F.lit(None).cast("int")).limit(0)
    w = Window.partitionBy(*group).orderBy(F.col(by).desc(), F.col(tiebreak).asc())
    return (df.withColumn(rank, F.row_number().over(w))
              .where(F.col(rank) <= k)
              .withColumn(rank, F.col(rank).cast("int")))


def rank_rows(df: DataFrame, group: Sequence[str] | str = "country", by: str = "cnt",
              tiebreak: str = "tag", rank: str = "rnk") -> DataFrame:
    """Number every row of each group 1.. by ``by`` descending, ties by ``tiebreak``.

    For small groups only, such as an already limited report.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.col(by).desc(), F.col(tiebreak).asc())
    return df.withColumn(rank, F.row_number().over(w).cast("int"))


def sort_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Order rows by a simple or composite key; strings compare as UTF-8 bytes."""
    return df.orderBy(*keys)


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in the total order ``order``.

    The rows are range-partitioned and sorted, each row takes its partition
    number and ordinal, and the sorted table is checkpointed to the shared
    folder so that its layout is fixed.  Partition sizes (one row per
    partition) give each partition's offset.  No task ever holds more than
    its own range of rows.  Rows equal on ``order`` get distinct positions in
    an unspecified order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ordered = df.orderBy(*order).withColumn("_row_tag", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_tag"), _ORDINAL_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    ordinal = F.col("_row_tag").bitwiseAND(F.lit((1 << _ORDINAL_BITS) - 1))
    return (ordered.withColumn("_part", part)
                   .join(F.broadcast(offsets), "_part")
                   .withColumn(name, (F.col("_offset") + ordinal + 1).cast("bigint"))
                   .drop("_part", "_offset", "_row_tag"))


def with_group_position(df: DataFrame, group: str, order: Sequence[str | Column],
                        name: str = "pos") -> DataFrame:
    """1-based position of each row within its ``group`` in the order ``order``.

    Built on ``with_position`` over ``(group, *order)``, so a large group is
    spread over many tasks instead of being sorted in one.
    """
    pos = with_position(df, [F.col(group), *order], "_gpos")
    first = pos.groupBy(group).agg(F.min("_gpos").alias("_first"))
    return (pos.join(first, group)
               .withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast("bigint"))
               .drop("_gpos", "_first"))
