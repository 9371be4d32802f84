"""Points against a gazetteer of very many small, overlapping boxes.

No box table is broadcast and no cell is searched in vain: each box is filed on
a grid whose cells are at least as wide as the box, so it touches at most four
of them.  Where many boxes meet many points, cells are split.  A
box is dropped from a cell when another one covers the whole cell and has its
centre nearer to every point there, so however densely boxes lie, few are left
in a small cell.  Points that occur many times are looked up once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.operators.geo import centre_distance, inside
from tagatlas.sources.tables import staged

#: Edge of the finest grid's cells in degrees, before any are split; each coarser grid has cells 16 times as wide.
FINEST_CELL = 1 / 1024
GRID_STEP = 4
#: Cells with more boxes and more different points than this are split, up to so many times, in four on each side.
CROWD = 16
MOST_SPLITS = 12
#: Grids above this level have cells wider than the world and are not split.
WORLD_LEVEL = 20


def _cell(value: Column, level: Column) -> Column:
    return F.floor(value / (FINEST_CELL * F.pow(F.lit(2.0), level)))


def _edges(cell: str) -> tuple[Column, Column]:
    """Both edges of a cell on one axis."""
    edge = FINEST_CELL * F.pow(F.lit(2.0), F.col("_level") - 2 * F.col("_splits"))
    return F.col(cell) * edge, (F.col(cell) + 1) * edge


def _split_crowded(filed: DataFrame, found: DataFrame) -> DataFrame:
    """``filed`` with crowded cells split, without boxes that can't be the nearest to any point of their cell."""
    cell = ["_level", "_gx", "_gy"]
    (west, east), (south, north) = _edges("_gx"), _edges("_gy")
    x, y = F.col("centre_lon"), F.col("centre_lat")
    covers = (F.col("min_lon") <= west) & (F.col("max_lon") >= east) & (F.col("min_lat") <= south) & (F.col("max_lat") >= north)
    farthest = centre_distance(F.when(y - south > north - y, south).otherwise(north),
                               F.when(x - west > east - x, west).otherwise(east), y, x)
    nearest = centre_distance(F.greatest(south, F.least(y, north)), F.greatest(west, F.least(x, east)), y, x)
    touches = (F.col("min_lon") < east) & (F.col("max_lon") >= west) & (F.col("min_lat") < north) & (F.col("max_lat") >= south)
    near = F.col("_bound").isNull() | (F.col("_level") > WORLD_LEVEL) | (nearest <= F.col("_bound"))
    levels = [row["_level"] for row in filed.select("_level").distinct().collect()]
    filed, parts = filed.withColumn("_splits", F.lit(0)), []
    for splits in range(MOST_SPLITS + 1):
        copies = filed
        if splits:
            for name in ("_gx", "_gy"):
                copies = copies.withColumn(name, F.explode(F.array(*(4 * F.col(name) + i for i in range(4)))))
            copies = copies.where(touches)
        points = _looked_up(found, [(level, splits) for level in levels]).groupBy(*cell).agg(F.count(F.lit(1)).alias("_points"))
        cells = copies.groupBy(*cell).agg(F.count(F.lit(1)).alias("_boxes"), F.min(F.when(covers, farthest)).alias("_bound")).join(points, cell)
        crowded = (F.col("_level") <= WORLD_LEVEL) & (F.col("_boxes") > CROWD) & (F.col("_points") > CROWD)
        cells = cells.select(*cell, "_bound", crowded.alias("_crowded"))
        if splits:
            # the new cells come to the boxes of the cell they were cut from, so copies that aren't kept are never shuffled
            cells = cells.withColumns({"_from_x": F.shiftright("_gx", 2), "_from_y": F.shiftright("_gy", 2)})
            kept = (filed.withColumnsRenamed({"_gx": "_from_x", "_gy": "_from_y"}).join(cells, ["_level", "_from_x", "_from_y"])
                    .where(touches & near).drop("_from_x", "_from_y"))
        else:
            kept = filed.join(cells, cell).where(near)
        kept = staged(kept.drop("_bound"), "filed-places")
        levels = [row["_level"] for row in kept.where("_crowded").select("_level").distinct().collect()]
        if splits == MOST_SPLITS or not levels:
            parts.append(kept.drop("_crowded"))
            break
        parts.append(kept.where("not _crowded").drop("_crowded"))
        filed = kept.where("_crowded").drop("_crowded").withColumn("_splits", F.lit(splits + 1))
    # a split cell is a whole one of a finer grid, so points are looked up once for each size of cells
    return reduce(DataFrame.unionByName, parts).withColumns({"_level": F.col("_level") - 2 * F.col("_splits"), "_splits": F.lit(0)})


def _looked_up(found: DataFrame, grids: list[tuple[int, int]]) -> DataFrame:
    """Each point with its cell on every grid, given by level and number of splits."""
    each = F.array(*[F.struct(F.lit(level).alias("_level"), F.lit(splits).alias("_splits")) for level, splits in grids]
                   ).cast("array<struct<_level: int, _splits: int>>")
    size = F.col("_grid._level") - 2 * F.col("_grid._splits")
    return found.withColumn("_grid", F.explode(each)).select(
        "_x", "_y", "_grid.*", _cell(F.col("_x"), size).alias("_gx"), _cell(F.col("_y"), size).alias("_gy"))


def nearest_place(points: DataFrame, places: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """``points`` with the ``place_id`` of the box around each that has the nearest centre, or null.

    ``places`` has ``place_id``, ``centre_lon``, ``centre_lat`` and the corners
    ``min_lon``, ``min_lat``, ``max_lon``, ``max_lat``.  Edges belong to a box,
    nothing wraps, and ties go to the lowest ``place_id``.  Every row of
    ``points`` stays; a null or NaN coordinate lies nowhere.
    """
    box = ["centre_lon", "centre_lat", "min_lon", "min_lat", "max_lon", "max_lat"]
    width = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"), F.lit(FINEST_CELL))
    filed = (places.where("min_lon <= max_lon and min_lat <= max_lat").groupBy(*box).agg(F.min("place_id").alias("place_id"))
             .withColumn("_level", (F.ceil(F.log2(width / FINEST_CELL) / GRID_STEP) * GRID_STEP).cast("int")))
    for axis, name in (("lon", "_gx"), ("lat", "_gy")):
        filed = filed.withColumn(name, F.explode(F.sequence(_cell(F.col(f"min_{axis}"), F.col("_level")),
                                                            _cell(F.col(f"max_{axis}"), F.col("_level")))))
    x, y = F.col("_x"), F.col("_y")
    found = staged(points.where(~F.isnan(lon) & ~F.isnan(lat)).select(F.col(lon).alias("_x"), F.col(lat).alias("_y")).distinct(), "points")
    filed = _split_crowded(staged(filed, "filed-places"), found)
    grids = [tuple(row) for row in filed.select("_level", "_splits").distinct().collect()]
    hits = _looked_up(found, grids).join(filed, ["_level", "_splits", "_gx", "_gy"]).where(
        inside(y, x, F.col("min_lon"), F.col("min_lat"), F.col("max_lon"), F.col("max_lat")))
    best = hits.groupBy("_x", "_y").agg(F.min(F.struct(
        centre_distance(y, x, F.col("centre_lat"), F.col("centre_lon")), "place_id")).alias("_best"))
    return (points.join(best, (F.col(lon) == x) & (F.col(lat) == y), "left")
            .select(*[F.col(c) for c in points.columns], F.col("_best.place_id").alias("place_id")))
