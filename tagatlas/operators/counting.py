"""Exact counting: tag and word counts, merging partial counts, histograms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.operators.ranking import top_k_per_group
from tagatlas.operators.tokens import tokenize_words


def tag_counts(df: DataFrame, group: Sequence[str] | str = "country", item: str = "tag",
               count: str = "cnt") -> DataFrame:
    """Occurrences per (group..., item); partial counts combine before the shuffle."""
    group = [group] if isinstance(group, str) else list(group)
    return df.groupBy(*group, item).agg(F.count(F.lit(1)).alias(count))


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of every white-space separated word of ``col``."""
    return tag_counts(tokenize_words(df, col), group=[], item="word")


def merge_counts(dfs: Iterable[DataFrame] | DataFrame, keys: Sequence[str] = ("country", "tag"),
                 count: str = "cnt") -> DataFrame:
    """Sum partial count tables into exact totals per key."""
    parts = [dfs] if isinstance(dfs, DataFrame) else list(dfs)
    stacked = reduce(lambda a, b: a.unionByName(b),
                     [p.select(*keys, count) for p in parts])
    return stacked.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))


def tag_histogram(counts: DataFrame, group: str = "country", item: str = "tag",
                  count: str = "cnt", max_items: int | None = None) -> DataFrame:
    """One ``map<item, count>`` per group, with ``n_tags`` entries.

    The map holds a group's whole vocabulary in one row; ``max_items`` keeps
    only the highest counts (ties by item bytes), limited before the shuffle.
    """
    if max_items is not None:
        counts = top_k_per_group(counts, max_items, group, count, item, "_r").drop("_r")
    entries = F.array_sort(F.collect_list(F.struct(F.col(item), F.col(count))))
    return (counts.groupBy(group)
                  .agg(F.map_from_entries(entries).alias("tags"))
                  .withColumn("n_tags", F.size("tags").cast("bigint")))
