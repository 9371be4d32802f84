"""Hotspots: k-means clustering of located points, separately in every group.

Points are first folded into small grid cells (weight and centroid per
cell), which bounds the work per iteration by the number of occupied cells
rather than by the number of records.  All groups iterate together: each
cell picks the nearest of its group's centres, and new centres are weighted
means computed with partial aggregation.  A group whose centres have settled
takes no part in later rounds.  Initial centres are the ``k`` heaviest coarse
cells of each group, so runs are repeatable.

Between rounds the centres, ``k`` per group, pass through the driver as a small
local table; Spark knows its size and broadcasts it only if it is small enough.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators.ranking import top_k_per_group


def _fold(points: DataFrame, group: str, x: str, y: str, resolution: float) -> DataFrame:
    gx, gy = F.floor(F.col(x) / resolution), F.floor(F.col(y) / resolution)
    return (points.groupBy(group, gx.alias("_ix"), gy.alias("_iy"))
                  .agg(F.count(F.lit(1)).alias("w"), F.sum(x).alias("_sx"), F.sum(y).alias("_sy"))
                  .select(group, "w", (F.col("_sx") / F.col("w")).alias("x"),
                          (F.col("_sy") / F.col("w")).alias("y")))


def _assign(cells: DataFrame, centres: DataFrame, group: str) -> DataFrame:
    """Each cell with its nearest centre; ``centres`` has a group's few centres as one array."""
    near = F.array_min(F.transform("_c", lambda c: F.struct(
        ((c["cx"] - F.col("x")) * (c["cx"] - F.col("x"))
         + (c["cy"] - F.col("y")) * (c["cy"] - F.col("y"))).alias("d2"),
        c["hotspot"].alias("hotspot"))))
    return (cells.join(centres, group)
                 .withColumn("_n", near)
                 .select(group, "w", "x", "y", F.col("_n.hotspot").alias("hotspot"),
                         F.sqrt(F.col("_n.d2")).alias("dist")))


def _local(spark: SparkSession, centres: list[Row], group: str) -> DataFrame:
    """One row per group with the array ``_c`` of its centres."""
    by_group: dict = {}
    for c in centres:
        by_group.setdefault(c[group], []).append({"hotspot": c["hotspot"], "cx": c["cx"], "cy": c["cy"]})
    centre = pa.struct([("hotspot", pa.int32()), ("cx", pa.float64()), ("cy", pa.float64())])
    schema = pa.schema([(group, pa.string()), ("_c", pa.list_(centre))])
    return spark.createDataFrame(pa.table({group: list(by_group), "_c": list(by_group.values())}, schema=schema))


def _settled(cells: DataFrame, centres: list[Row], group: str, tolerance: float) -> list[Row]:
    """The centres at the middle of their cells, once none of their group moves any more; one without cells stays."""
    done, moving = [], centres
    while moving:
        middles = _assign(cells, _local(cells.sparkSession, moving, group), group).groupBy(group, "hotspot").agg(
            (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("cx"),
            (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("cy"))
        middle = {(m[group], m["hotspot"]): m for m in middles.collect()}
        after = [middle.get((c[group], c["hotspot"]), c) for c in moving]
        open_groups = {c[group] for c, m in zip(moving, after, strict=True)
                       if abs(c["cx"] - m["cx"]) + abs(c["cy"] - m["cy"]) > tolerance}
        done += [c for c in after if c[group] not in open_groups]
        moving = [c for c in after if c[group] in open_groups]
    return done


def hotspots(points: DataFrame, k: int = 5, group: str = "country", x: str = "longitude",
             y: str = "latitude", resolution: float = 0.01,
             seed_resolution: float = 1.0, tolerance: float | None = None) -> DataFrame:
    """Up to ``k`` hotspots per group: centre, number of points and mean distance.

    Iterates until no centre moves more than ``tolerance`` degrees, by default
    the size of a cell, below which points are not told apart.

    Output: group, hotspot (1 = largest), centre_lon, centre_lat, photos, spread.
    """
    cells = _fold(points.where(F.col(x).isNotNull() & F.col(y).isNotNull()
                               & ~F.isnan(x) & ~F.isnan(y)), group, x, y, resolution)
    cells = cells.checkpoint(eager=True).coalesce(cells.sparkSession.sparkContext.defaultParallelism)
    coarse = (cells.groupBy(group, F.floor(F.col("x") / seed_resolution).alias("_ix"),
                            F.floor(F.col("y") / seed_resolution).alias("_iy"))
                   .agg(F.sum("w").alias("cnt"),
                        (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("cx"),
                        (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("cy"))
                   .withColumn("tag", F.format_string("%012d:%012d", F.col("_ix") + 10**9,
                                                      F.col("_iy") + 10**9)))
    seeds = top_k_per_group(coarse, k, group, "cnt", "tag", "hotspot")
    centres = _settled(cells, seeds.select(group, "hotspot", "cx", "cy").collect(), group,
                       resolution if tolerance is None else tolerance)
    final = _assign(cells, _local(cells.sparkSession, centres, group), group)
    sized = final.groupBy(group, "hotspot").agg(
        F.sum("w").alias("photos"), (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("centre_lon"),
        (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("centre_lat"),
        (F.sum(F.col("dist") * F.col("w")) / F.sum("w")).alias("spread"))
    ranked = top_k_per_group(sized.withColumn("_key", F.col("hotspot").cast("string")), k, group,
                             "photos", "_key", "rank")
    return ranked.select(group, F.col("rank").alias("hotspot"), "centre_lon", "centre_lat",
                         F.col("photos").cast("bigint"), "spread")
