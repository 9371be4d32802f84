"""Points against true outlines: any number of parts, slanted edges and holes.

A point's bounding boxes are looked up first (``tagatlas.operators.geo``).  Only for
those outlines are edges compared, and only the ones at the point's latitude: edges
are filed by narrow bands of latitude, so an outline with very many corners costs
a point no more than the few edges of one band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.operators import geo

#: Height of a band of latitude in degrees.
BAND_DEG = 0.125
MAX_BROADCAST_EDGES = 1_000_000


def _edges(outlines: DataFrame) -> DataFrame:
    """One row per edge, ``low`` and ``high`` being its ends by latitude; a ring's last corner meets its first."""
    ring = outlines.select("country", F.explode("rings").alias("ring")).where(F.size("ring") > 0)
    following = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    ends = ring.select("country", F.explode(F.arrays_zip(F.col("ring").alias("a"), following.alias("b"))).alias("edge"))
    a, b = F.col("edge.a"), F.col("edge.b")
    rising = a["lat"] <= b["lat"]
    return ends.select("country", F.when(rising, a).otherwise(b).alias("low"), F.when(rising, b).otherwise(a).alias("high"))


def _side(edge: Column, lat: Column, lon: Column) -> Column:
    """Positive west of a rising edge, negative east of it, zero on its line."""
    low, high = edge["low"], edge["high"]
    return (high["lon"] - low["lon"]) * (lat - low["lat"]) - (high["lat"] - low["lat"]) * (lon - low["lon"])


def outline_join(points: DataFrame, outlines: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """One row per row of ``points`` and outline containing it, with the outline's ``country``.

    ``outlines`` holds each ``country`` once, and ``rings``: an array of rings, each an array
    of corners ``struct(lon, lat)`` in either direction from any start.  What lies within an odd number of rings is
    inside, so a ring within another cuts a hole and separate rings are separate parts.
    Edges and corners, those of holes too, belong to the outline; nothing wraps.  Null and NaN
    coordinates lie nowhere, and a ``country`` column of ``points`` is replaced.
    """
    edges = _edges(outlines)
    ends = {axis: (F.least(F.col(f"low.{axis}"), F.col(f"high.{axis}")), F.greatest(F.col(f"low.{axis}"), F.col(f"high.{axis}")))
            for axis in ("lon", "lat")}
    boxes = edges.groupBy("country").agg(*[
        pick(ends[axis][side]).alias(f"{name}_{axis}")
        for axis in ("lon", "lat") for side, (name, pick) in enumerate((("min", F.min), ("max", F.max)))]).select(
        "*", F.lit(0).alias("country_id"), F.lit(0.0).alias("centre_lon"), F.lit(0.0).alias("centre_lat"))
    near = geo.box_join(points.drop("country"), boxes, lat, lon).drop("country_id", "distance")

    def band(value: Column) -> Column:
        return F.floor(value / BAND_DEG)
    filed = edges.withColumn("_band", F.explode(F.sequence(band(F.col("low.lat")), band(F.col("high.lat")))))
    by_band = filed.groupBy("country", "_band").agg(F.collect_list(F.struct("low", "high")).alias("_edges"))
    if filed.count() <= MAX_BROADCAST_EDGES:
        by_band = F.broadcast(by_band)

    y, x = F.col(lat), F.col(lon)
    # a ray to the east crosses an edge that is open at its upper end
    crossed = F.filter("_edges", lambda e: (e["low"]["lat"] <= y) & (y < e["high"]["lat"]) & (_side(e, y, x) > 0))
    touched = F.exists("_edges", lambda e: (
        (_side(e, y, x) == 0) & y.between(e["low"]["lat"], e["high"]["lat"])
        & x.between(F.least(e["low"]["lon"], e["high"]["lon"]), F.greatest(e["low"]["lon"], e["high"]["lon"]))))
    return (near.withColumn("_band", band(y)).join(by_band, ["country", "_band"])
            .where(touched | (F.size(crossed) % 2 == 1)).select(*[c for c in points.columns if c != "country"], "country"))
