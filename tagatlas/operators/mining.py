"""Pair association rules: "tag A suggests tag B" over per-record tag sets.

Counting follows the a-priori rule: a pair can reach the support threshold
only if both of its tags do, so tags are counted alone first and each
record's set is cut down to frequent tags before pairs are formed.  Pairs
are generated inside a record (never across records) and counted with
partial aggregation, so hot pairs combine before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.operators.graph import linked_groups

#: Up to this many frequent items, records are cut down in place; beyond it, by a join on the item.
MAX_KNOWN_ITEMS = 10_000


def tag_sets(df: DataFrame, col: str = "user_tags") -> DataFrame:
    """One transaction per record with a non-empty tag: its distinct non-empty tags."""
    tags = F.array_distinct(F.filter(F.split(F.col(col), ",", -1), lambda t: t != ""))
    numbered = (df.select(tags.alias("items"))
                  .where(F.size("items") > 0)
                  .withColumn("txn", F.monotonically_increasing_id()))
    # saved once, so every later branch sees the same transaction ids
    return numbered.checkpoint(eager=True)


def pair_rules(transactions: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules between two different items with support and confidence at the thresholds.

    ``transactions`` has ``txn`` (unique id) and ``items`` (distinct items).
    Output: antecedent, consequent, both, support, confidence.
    """
    total = transactions.count()
    if total == 0:
        return transactions.sparkSession.createDataFrame(
            [], "antecedent string, consequent string, both bigint, support double, confidence double")
    min_count = max(1, math.floor(min_support * total) - 1)
    singles = transactions.select("txn", F.explode("items").alias("item"))
    item_counts = singles.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # saved, because it is used to cut down the records and again for the confidence
    frequent = item_counts.where((F.col("n") / F.lit(total)) >= F.lit(min_support)).checkpoint(eager=True)
    if frequent.count() <= MAX_KNOWN_ITEMS:
        known = [row["item"] for row in frequent.select("item").collect()]
        kept = transactions.select(F.array_sort(F.filter("items", lambda item: item.isin(known))).alias("items"))
    else:
        kept = (singles.join(frequent.select("item"), "item", "left_semi")
                       .groupBy("txn").agg(F.array_sort(F.collect_list("item")).alias("items")))
    kept = kept.where(F.size("items") >= 2)
    m = F.size("items")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), m - 1),
        lambda i: F.transform(F.sequence(i + 1, m),
                              lambda j: F.struct(F.element_at("items", i).alias("a"),
                                                 F.element_at("items", j).alias("b")))))
    both = (kept.select(F.explode(pairs).alias("p"))
                .groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
                .agg(F.count(F.lit(1)).alias("both"))
                .where(F.col("both") >= F.lit(min_count)))
    directed = (both.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "both")
                    .unionByName(both.select(F.col("b").alias("antecedent"),
                                             F.col("a").alias("consequent"), "both")))
    rules = directed.join(frequent.select(F.col("item").alias("antecedent"), "n"), "antecedent")
    support = F.col("both") / F.lit(total)
    confidence = F.col("both") / F.col("n")
    return (rules.where((support >= F.lit(min_support)) & (confidence >= F.lit(min_confidence)))
                 .select("antecedent", "consequent", "both", support.alias("support"),
                         confidence.alias("confidence")))


def companions(transactions: DataFrame, min_rows: int, one_in: int) -> DataFrame:
    """Pairs ``a < b`` of items that share at least one in ``one_in`` of the records holding either.

    Both items are in ``min_rows`` records or more; ``n_a``, ``n_b`` and
    ``both`` are the numbers of records.  A pair can only qualify if its rarer
    item has a fair share of the records of the other one, so an item that is
    nearly everywhere is paired with few others.
    """
    singles = transactions.select("txn", F.explode("items").alias("item"))
    common = singles.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    kept = (singles.join(common, "item").groupBy("txn")
            .agg(F.array_sort(F.collect_list(F.struct("item", "n"))).alias("items")).where(F.size("items") > 1))
    pairs = F.flatten(F.transform("items", lambda a, i: F.transform(
        F.filter(F.slice("items", i + 2, F.size("items")),
                 lambda b: one_in * F.least(a["n"], b["n"]) >= F.greatest(a["n"], b["n"])),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return (kept.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.a.item").alias("a"), F.col("p.b.item").alias("b"), F.col("p.a.n").alias("n_a"), F.col("p.b.n").alias("n_b"))
            .agg(F.count(F.lit(1)).alias("both")).where((one_in + 1) * F.col("both") >= F.col("n_a") + F.col("n_b")))


def themes(transactions: DataFrame, min_rows: int, one_in: int) -> DataFrame:
    """Items joined by chains of ``companions``: ``theme`` (its first item), ``item``, ``n`` and ``theme_size``."""
    links = companions(transactions, min_rows, one_in).checkpoint()
    groups = linked_groups(links.select("a", "b"))
    sizes = groups.groupBy("first").agg(F.count(F.lit(1)).alias("theme_size"))
    counts = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("n_a").alias("n")),
                                            F.struct(F.col("b").alias("node"), F.col("n_b").alias("n")))).alias("c")).select("c.*").distinct()
    return (groups.join(sizes, "first").join(counts, "node")
            .select(F.col("first").alias("theme"), F.col("node").alias("item"), "n", "theme_size"))
