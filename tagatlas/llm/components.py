"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.texts import staged


def _large_star(both: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour (itself included)."""
    return (both.where("b > a").join(nodes.select("a", "least"), "a").where("b != least")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(down: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them; edges point to the smaller node."""
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    linked = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node on an edge ``(a, b)``.

    Edges may repeat, point either way or be loops; loops alone name no node.
    Each step is written to shared storage.  The steps end when every node is
    either the least of its neighbours or has a single one, which is smaller:
    then each component is a star around its least node.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nodes = staged(both.groupBy("a").agg(F.min("b").alias("near"), F.count(F.lit(1)).alias("n")).select(
            "a", F.least("a", "near").alias("least"), ((F.col("near") < F.col("a")) & (F.col("n") > 1)).alias("open")), "nodes")
        if nodes.where("open").isEmpty():
            return nodes.select(F.col("a").alias("node"), F.col("least").alias("component"))
        edges = staged(_small_star(staged(_large_star(both, nodes), "large-stars")), "edges")
