"""Groups of linked nodes in a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(edges: DataFrame) -> DataFrame:
    """``node`` and ``first``, the least node that can be reached from it, for every node of an edge ``(a, b)``.

    Every node starts as its own first.  In each round it takes the least first
    next door, and then the first of that one, so that the reach of a node
    doubles and long chains end after a few rounds.  Edges may repeat, point
    either way or join a node to itself.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    firsts = both.select(F.col("a").alias("node")).distinct().withColumn("first", F.col("node"))
    while True:
        next_door = (both.join(firsts.select(F.col("node").alias("b"), "first"), "b")
                     .groupBy(F.col("a").alias("node")).agg(F.min("first").alias("near")))
        stepped = firsts.join(next_door, "node").select(
            "node", F.col("first").alias("before"), F.least("first", "near").alias("via")).checkpoint()
        beyond = stepped.select(F.col("node").alias("via"), F.col("via").alias("first"))
        moved = stepped.join(beyond, "via").select("node", "first", (F.col("first") != F.col("before")).alias("moved")).checkpoint()
        firsts = moved.select("node", "first")
        if moved.where("moved").isEmpty():
            return firsts
