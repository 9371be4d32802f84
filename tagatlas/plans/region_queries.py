"""Queries about the country box table itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators.geo import GRID_DEG, _cell, _valid_boxes, inside
from tagatlas.sources.tables import read_table


def box_shape(min_lon, min_lat, max_lon, max_lat) -> F.Column:
    """'inverted', 'point', 'line' or 'box'."""
    return (F.when((min_lon > max_lon) | (min_lat > max_lat), F.lit("inverted"))
             .when((min_lon == max_lon) & (min_lat == max_lat), F.lit("point"))
             .when((min_lon == max_lon) | (min_lat == max_lat), F.lit("line"))
             .otherwise(F.lit("box")))


def overlap_counts(regions: DataFrame, cell_deg: float = GRID_DEG) -> DataFrame:
    """Per box, the number of other boxes sharing at least one point with it.

    Boxes are listed under the grid cells they touch and paired only within
    a cell.  A pair is counted in the one cell holding the lower corner of
    its intersection, so no pair is counted twice and no pair of boxes far
    apart is ever formed.
    """
    boxes = _valid_boxes(regions).select("country_id", "min_lon", "min_lat", "max_lon", "max_lat")
    cells = (boxes.withColumn("_gx", F.explode(F.sequence(_cell(F.col("min_lon"), "lon", cell_deg),
                                                          _cell(F.col("max_lon"), "lon", cell_deg))))
                  .withColumn("_gy", F.explode(F.sequence(_cell(F.col("min_lat"), "lat", cell_deg),
                                                          _cell(F.col("max_lat"), "lat", cell_deg)))))
    a, b = cells.alias("a"), cells.alias("b")
    meet = ((F.col("a.min_lon") <= F.col("b.max_lon")) & (F.col("b.min_lon") <= F.col("a.max_lon"))
            & (F.col("a.min_lat") <= F.col("b.max_lat")) & (F.col("b.min_lat") <= F.col("a.max_lat")))
    corner_x = _cell(F.greatest(F.col("a.min_lon"), F.col("b.min_lon")), "lon", cell_deg)
    corner_y = _cell(F.greatest(F.col("a.min_lat"), F.col("b.min_lat")), "lat", cell_deg)
    pairs = a.join(b, (F.col("a._gx") == F.col("b._gx")) & (F.col("a._gy") == F.col("b._gy"))
                   & (F.col("a.country_id") != F.col("b.country_id")))
    pairs = pairs.where(meet & (corner_x == F.col("a._gx")) & (corner_y == F.col("a._gy")))
    return pairs.groupBy(F.col("a.country_id").alias("country_id")).agg(
        F.count(F.lit(1)).alias("overlaps"))


def region_box_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every box with its shape, whether its centre lies inside and its overlap count."""
    regions = read_table(spark, tables_dir, "country_boxes")
    c = F.col
    audited = regions.select(
        "country", "country_id",
        box_shape(c("min_lon"), c("min_lat"), c("max_lon"), c("max_lat")).alias("shape"),
        inside(c("centre_lat"), c("centre_lon"), c("min_lon"), c("min_lat"), c("max_lon"),
               c("max_lat")).alias("centre_inside"))
    return (audited.join(overlap_counts(regions), "country_id", "left")
                   .select("country", "country_id", "shape", "centre_inside",
                           F.coalesce("overlaps", F.lit(0)).cast("int").alias("overlaps")))


REGION_BOX_AUDIT_SQL = """
WITH valid AS (SELECT * FROM country_boxes WHERE min_lon <= max_lon AND min_lat <= max_lat),
box_overlaps AS (
  SELECT a.country_id, count(*) AS n FROM valid a JOIN valid b
    ON a.country_id <> b.country_id AND a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon
   AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat
  GROUP BY a.country_id)
SELECT country, country_id,
       CASE WHEN min_lon > max_lon OR min_lat > max_lat THEN 'inverted'
            WHEN min_lon = max_lon AND min_lat = max_lat THEN 'point'
            WHEN min_lon = max_lon OR min_lat = max_lat THEN 'line' ELSE 'box' END AS shape,
       centre_lat BETWEEN min_lat AND max_lat AND centre_lon BETWEEN min_lon AND max_lon AS centre_inside,
       CAST(coalesce(o.n, 0) AS INTEGER) AS "overlaps"
FROM country_boxes LEFT JOIN box_overlaps o USING (country_id)
"""
