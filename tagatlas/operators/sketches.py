"""Bounded-memory estimates: frequent-item summaries, distinct counts, samples.

``frequent_items`` builds a Misra-Gries summary of each group in every task
(at most ``capacity`` counters per group, trimmed as batches arrive), so only
``capacity`` rows per group and task enter the shuffle.  Summaries merge by
adding counters; the error of a summed counter is at most the sum of the
amounts trimmed, which is below ``n / (capacity + 1)`` for a group of ``n``
occurrences.  Counters never overestimate, and ``slack`` bounds the
underestimate, so ``cnt + slack`` never underestimates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tagatlas.session import ship_with_tasks

_GROUP = "_group"
ship_with_tasks(__name__)


def _trim(counts: pd.DataFrame, keys: list[str], capacity: int) -> tuple[pd.DataFrame, pd.Series]:
    """Keep the largest ``capacity`` counters per group, less the next largest count (never below 0)."""
    counts = counts.sort_values([*keys, "cnt"], ascending=[True] * len(keys) + [False], kind="stable")
    place = counts.groupby(keys, sort=False).cumcount()
    cut = counts[place == capacity].set_index(keys)["cnt"]
    if cut.empty:
        return counts, cut
    cut_per_row = counts.set_index(keys).index.map(cut).fillna(0).to_numpy()
    counts = counts.assign(cnt=(counts["cnt"].to_numpy() - cut_per_row).clip(min=0))
    return counts[(place < capacity).to_numpy()], cut


def _summarize_partition(keys: list[str], item: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        slack = pd.Series(dtype="int64")
        totals = pd.Series(dtype="int64")
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf.groupby([*keys, item], sort=False).size().rename("cnt").reset_index()
            totals = totals.add(counts.groupby(keys)["cnt"].sum(), fill_value=0)
            acc = counts if acc is None else (
                pd.concat([acc, counts]).groupby([*keys, item], sort=False)["cnt"].sum().reset_index())
            if len(acc) > 2 * capacity * len(totals):
                acc, cut = _trim(acc, keys, capacity)
                slack = slack.add(cut, fill_value=0)
        if acc is None:
            return
        acc, cut = _trim(acc, keys, capacity)
        slack = slack.add(cut, fill_value=0)
        meta = pd.DataFrame({"_total": totals}).join(pd.DataFrame({"_slack": slack}), how="left")
        meta = meta.fillna(0).reset_index()
        items = acc.assign(_slack=0, _total=0)
        meta = meta.assign(**{item: None, "cnt": 0})
        out = pd.concat([items, meta[[*keys, item, "cnt", "_slack", "_total"]]], ignore_index=True)
        yield out.astype({"cnt": "int64", "_slack": "int64", "_total": "int64"})
    return run


def frequent_items(df: DataFrame, item: str, group: Sequence[str] = (), capacity: int = 1000) -> DataFrame:
    """Merged summary: ``group..., item, cnt, slack, total`` per kept counter.

    ``cnt`` is a lower bound of the item's count in its group, ``cnt + slack``
    an upper bound, ``total`` the group's exact number of occurrences.
    """
    keys = list(group) or [_GROUP]
    src = df.select(*(group or [F.lit("").alias(_GROUP)]), F.col(item).cast("string").alias(item))
    schema = StructType([*[src.schema[k] for k in keys], StructField(item, StringType()),
                         StructField("cnt", LongType()), StructField("_slack", LongType()),
                         StructField("_total", LongType())])
    parts = src.mapInPandas(_summarize_partition(keys, item, capacity), schema)
    merged = parts.groupBy(*keys, item).agg(F.sum("cnt").alias("cnt"), F.sum("_slack").alias("_slack"),
                                            F.sum("_total").alias("_total"))
    meta = merged.where(F.col(item).isNull()).select(*keys, F.col("_slack").alias("slack"),
                                                     F.col("_total").alias("total"))
    counters = merged.where(F.col(item).isNotNull()).select(*keys, item, "cnt")
    out = counters.join(meta, keys)
    return out.drop(_GROUP) if not group else out


def approx_distinct(df: DataFrame, group: Sequence[str], col: str, rsd: float = 0.01,
                    name: str = "estimate") -> DataFrame:
    """HyperLogLog++ distinct counts per group in fixed memory per group."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))


def bernoulli_sample(table: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a Parquet table independently with probability ``fraction``.

    A row is chosen by its file and its place there, so the same seed keeps
    the same rows however the files are split over tasks.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return table.where(draw < F.lit(int((fraction - 0.5) * 2**64)).cast("bigint")) if fraction < 1 else table
