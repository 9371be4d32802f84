"""For every point, the points nearest to it, exactly and at any density.

A first guess bounds each point's search: points are sorted along a Z-shaped
curve, on which neighbours in the plane mostly stand close together, and the
distance to the k-th nearest of a few neighbours in that order is a radius
within which the true ones must lie.  Then each search circle is filed on a grid
whose cells are about as wide as the circle, where it meets all points of the
few cells it touches.  Circles are wide only where points are sparse, so a cell
holds few circles of its size, however many points a city puts into it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tagatlas.sources.tables import staged

#: The finest cells are 2^-20 degrees wide, and the grid has 2^30 of them along each axis.
CELL_BITS, AXIS_BITS = 20, 30
#: Each coarser grid has cells four times as wide.
LEVELS = range(0, AXIS_BITS + 1, 2)
#: On the curve, so many times k sites before and after each bound its search; more make circles smaller, and numpy is quick at it.
LOOKED_AT = 4


def _finest_cell(value: Column) -> Column:
    """Number of the finest cell along an axis; values beyond the grid belong to its outermost cells."""
    half = 1 << (AXIS_BITS - CELL_BITS - 1)
    inside = F.greatest(F.least(value, F.lit(float(half))), F.lit(float(-half)))
    return F.least(F.floor((inside + half) * (1 << CELL_BITS)), F.lit((1 << AXIS_BITS) - 1))


def _curve_position(x: Column, y: Column) -> Column:
    """Place of a finest cell on the curve: the bits of both cell numbers in turn."""
    def spaced(bits: Column) -> Column:
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits
    return spaced(x).bitwiseOR(F.shiftleft(spaced(y), 1))


def _search_radius(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Add ``reach`` to sites in curve order: the k-th least distance to the sites that stand near each."""
    span = LOOKED_AT * k

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
            x, y = rows["x"].to_numpy(), rows["y"].to_numpy()
            near = np.full((2 * span, len(rows)), np.inf)
            with np.errstate(over="ignore"):
                for step in range(1, min(span, len(rows) - 1) + 1):
                    gap = np.hypot(x[step:] - x[:-step], y[step:] - y[:-step])
                    near[2 * step - 2, step:] = gap
                    near[2 * step - 1, :-step] = gap
            # a little wider, so that rounding never leaves a neighbour outside
            reach = np.partition(near, k - 1, axis=0)[k - 1] * (1 + 1e-9) + 1e-12 * (1 + np.abs(x) + np.abs(y))
            yield batch.assign(reach=reach[len(rows) - len(batch):])
            before = rows.tail(span)
    return measured


def nearest_neighbours(points: DataFrame, k: int, item: str = "photo_id", lat: str = "latitude",
                       lon: str = "longitude") -> DataFrame:
    """The ``k`` other items nearest to each: ``item, rnk, near_<item>, distance``.

    ``points`` holds each ``item`` once, with finite coordinates.  Distance is
    plane distance in degrees without wrapping, and ties go to the lower item.
    With ``k`` or fewer other items, all of them are returned.  At most ``k + 1`` items
    of one spot can be anybody's neighbours, so a spot is searched from and
    found once, however many items it has.
    """
    placed = staged(points.where(F.col(item).isNotNull()).select(
        F.col(item).alias("item"), F.col(lon).alias("x"), F.col(lat).alias("y")), "placed-items")
    first_here = Window.partitionBy("x", "y").orderBy("item")
    # a site goes by its lowest item, because tables dealt out by coordinates are dealt out again for each later step
    sites = staged(placed.withColumn("place", F.row_number().over(first_here)).where(F.col("place") <= k + 1)
                   .groupBy("x", "y").agg(F.min("item").alias("site"), F.collect_list("item").alias("items")), "sites")
    gx, gy = _finest_cell(F.col("x")), _finest_cell(F.col("y"))
    ordered = (sites.select("site", "x", "y", _curve_position(gx, gy).alias("curve"))
               .repartitionByRange("curve", "x", "y").sortWithinPartitions("curve", "x", "y").drop("curve"))
    circles = ordered.mapInPandas(_search_radius(k), StructType([*ordered.schema, StructField("reach", DoubleType())]))

    wide_enough = [F.when(F.col("reach") <= 2.0 ** (level - CELL_BITS), F.lit(level)) for level in LEVELS[:-1]]
    circles = staged(circles.withColumn("level", F.coalesce(*wide_enough, F.lit(LEVELS[-1]))), "search-circles")
    levels = [row["level"] for row in circles.select("level").distinct().collect()]
    for axis in ("x", "y"):
        ends = [F.expr(f"shiftright({name}, level)") for name in ("low", "high")]
        circles = (circles.withColumn("low", _finest_cell(F.col(axis) - F.col("reach")))
                   .withColumn("high", _finest_cell(F.col(axis) + F.col("reach")))
                   .withColumn(f"g{axis}", F.explode(F.sequence(*ends))).drop("low", "high"))
    circles = circles.withColumnsRenamed({"x": "from_x", "y": "from_y"})

    filed = (sites.select("x", "y", "items", gx.alias("gx"), gy.alias("gy"), F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level"))
             .withColumns({"gx": F.expr("shiftright(gx, level)"), "gy": F.expr("shiftright(gy, level)")}))
    dx, dy = F.col("x") - F.col("from_x"), F.col("y") - F.col("from_y")
    found = (circles.join(filed, ["level", "gx", "gy"]).withColumn("distance", F.sqrt(dy * dy + dx * dx))
             .where("distance <= reach").select("site", "distance", F.explode("items").alias("near")))
    by_distance = Window.partitionBy("site").orderBy("distance", "near")
    nearest = (found.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= k + 1)
               .groupBy("site").agg(F.array_sort(F.collect_list(F.struct("distance", "near"))).alias("nearest")))
    others = F.slice(F.filter("nearest", lambda other: other["near"] != F.col("item")), 1, k)
    return (placed.join(sites.select("x", "y", "site"), ["x", "y"]).select("item", "site").join(nearest, "site")
            .select("item", F.posexplode(others).alias("place", "other"))
            .select(F.col("item").alias(item), (F.col("place") + 1).alias("rnk"),
                    F.col("other.near").alias(f"near_{item}"), F.col("other.distance").alias("distance")))
