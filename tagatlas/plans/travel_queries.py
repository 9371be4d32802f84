"""Where photos are taken on the map, and how their owners move between countries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.operators.neighbours import nearest_neighbours
from tagatlas.plans.photo_queries import locate
from tagatlas.plans.reference_sql import LOCATED_PHOTOS_CTE
from tagatlas.sources.tables import read_table

MAX_ZOOM = 10
#: Just beyond the edge of the square web map, where its vertical axis is still finite.
BEYOND_EDGE = 86.0


def web_tile(longitude: Column, latitude: Column, zoom: int) -> tuple[Column, Column]:
    """Column and row of the square web map tile at ``zoom`` that holds a point."""
    side = 1 << zoom
    lat = F.radians(F.greatest(F.least(latitude, F.lit(BEYOND_EDGE)), F.lit(-BEYOND_EDGE)))
    across = (longitude + 180) / 360
    down = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2
    return tuple(F.least(F.greatest(F.floor(share * side), F.lit(0)), F.lit(side - 1)).cast("int")
                 for share in (across, down))


def map_tiles(photos: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """``photos`` and distinct ``users`` per web map tile at every zoom from 0 to ``max_zoom``.

    Records are counted per owner and finest tile first.  A tile's parent is
    found by halving its numbers, so only those counts are repeated per zoom.
    Records without a finite point on the globe are left out.
    """
    x, y = web_tile(F.col("longitude"), F.col("latitude"), max_zoom)
    finest = (photos.where(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))
              .select("user_id", x.alias("x"), y.alias("y"))
              .groupBy("x", "y", "user_id").agg(F.count(F.lit(1)).alias("photos")))
    per_owner = (finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
                 .select("zoom", F.expr(f"shiftright(x, {max_zoom} - zoom)").alias("x"),
                         F.expr(f"shiftright(y, {max_zoom} - zoom)").alias("y"), "user_id", "photos")
                 .groupBy("zoom", "x", "y", "user_id").agg(F.sum("photos").alias("photos")))
    return per_owner.groupBy("zoom", "x", "y").agg(F.sum("photos").alias("photos"), F.count("user_id").alias("users"))


def photo_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos and owners per web map tile, to draw a heat map that can be zoomed."""
    return map_tiles(read_table(spark, tables_dir, "photos"))


PHOTO_MAP_TILES_SQL = f"""
WITH placed AS (
  SELECT user_id, (longitude + 180) / 360 AS across,
         (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 AS down
  FROM (SELECT *, greatest(least(latitude, {BEYOND_EDGE}), -{BEYOND_EDGE}) AS lat FROM photos
        WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
          AND NOT isnan(longitude) AND NOT isnan(latitude))),
tiled AS (
  SELECT user_id, CAST(z AS INTEGER) AS zoom,
         CAST(least(greatest(floor(across * 2 ** z), 0), 2 ** z - 1) AS INTEGER) AS x,
         CAST(least(greatest(floor(down * 2 ** z), 0), 2 ** z - 1) AS INTEGER) AS y
  FROM placed, range({MAX_ZOOM + 1}) AS zooms(z))
SELECT zoom, x, y, count(*) AS photos, count(DISTINCT user_id) AS users FROM tiled GROUP BY zoom, x, y
"""

# ---------------------------------------------------------------- moves between countries

TIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\\z"


def country_moves(located: DataFrame) -> DataFrame:
    """``moves`` and distinct ``users`` per pair of countries that follow each other on an owner's way.

    ``located`` holds ``user_id``, ``photo_id``, ``country``, ``country_id``
    and ``taken`` (a time), which order an owner's records.  Neighbours are
    compared within each owner's days, then each day's end with the next
    day's start.  So no task needs all records of one owner, only one row for
    each of their days.
    """
    order = F.struct("taken", "photo_id", "country_id", "country")
    places = located.select("user_id", F.to_date("taken").alias("day"), order.alias("place"))
    in_day = Window.partitionBy("user_id", "day").orderBy("place")
    within = places.select("user_id", F.lag("place.country").over(in_day).alias("from_country"),
                           F.col("place.country").alias("to_country"))
    days = places.groupBy("user_id", "day").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    between = days.select(
        "user_id", F.lag("last.country").over(Window.partitionBy("user_id").orderBy("day")).alias("from_country"),
        F.col("first.country").alias("to_country"))
    per_owner = (within.unionByName(between).where("from_country != to_country")
                 .groupBy("from_country", "to_country", "user_id").agg(F.count(F.lit(1)).alias("moves")))
    return per_owner.groupBy("from_country", "to_country").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))


def travel_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often photo owners move from one country to another, in the order in which they took their photos.

    Records without a country, an owner or a real time of taking are left out.
    """
    photos = (read_table(spark, tables_dir, "photos").where(F.col("date_taken").rlike(TIME_PATTERN))
              .withColumn("taken", F.col("date_taken").try_cast("timestamp_ntz")).where("taken is not null and user_id is not null"))
    return country_moves(locate(photos, read_table(spark, tables_dir, "country_boxes"), ("user_id", "photo_id", "taken")))


TRAVEL_FLOWS_SQL = f"""
WITH {LOCATED_PHOTOS_CTE},
dated AS (
  SELECT user_id, photo_id, country, country_id, TRY_CAST(date_taken AS TIMESTAMP) AS taken FROM located
  WHERE country IS NOT NULL AND user_id IS NOT NULL
    AND regexp_full_match(date_taken, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?')),
steps AS (
  SELECT user_id, country AS to_country,
         lag(country) OVER (PARTITION BY user_id ORDER BY taken, photo_id, country_id) AS from_country
  FROM dated WHERE taken IS NOT NULL)
SELECT from_country, to_country, count(*) AS moves, count(DISTINCT user_id) AS users
FROM steps WHERE from_country <> to_country GROUP BY from_country, to_country
"""

# ---------------------------------------------------------------- visits

VISIT_BREAK_DAYS = 7
VISIT_DISTANCE_DEG = 1.0


def visits(taken: DataFrame, break_days: float = VISIT_BREAK_DAYS, distance_deg: float = VISIT_DISTANCE_DEG) -> DataFrame:
    """Each owner's photos cut into stays in one area without a long break.

    ``taken`` holds ``user_id``, ``photo_id``, ``longitude``, ``latitude`` and
    the time ``taken``.  A visit ends at a longer break than ``break_days`` or a
    longer step than ``distance_deg``.  An owner's photos are put in order
    month by month, and only a month's first and last photo and its number of
    visits are carried on to the next, so that an account with very many
    photos is not one task's work.
    """
    # adding zero makes -0.0 a plain 0.0
    place = F.struct("taken", "photo_id", *((F.col(axis) + F.lit(0.0)).alias(axis) for axis in ("longitude", "latitude")))
    photos = (taken.select("user_id", F.trunc("taken", "month").alias("month"), place.alias("at"))
              .where("user_id is not null and month is not null"))

    def apart(before: Column, at: Column) -> Column:
        dlat, dlon = at["latitude"] - before["latitude"], at["longitude"] - before["longitude"]
        late = F.unix_micros(at["taken"]) - F.unix_micros(before["taken"]) > round(break_days * 86_400e6)
        return before.isNull() | late | (F.sqrt(dlat * dlat + dlon * dlon) > distance_deg)
    in_month = Window.partitionBy("user_id", "month").orderBy("at")
    before, at = F.col("before"), F.col("at")
    started = photos.withColumn("before", F.lag("at").over(in_month)).withColumn(
        "begins", F.when(before.isNotNull() & (before != at) & apart(before, at), 1).otherwise(0))
    numbered = started.withColumn("in_month", F.sum("begins").over(in_month.rowsBetween(Window.unboundedPreceding, 0)))

    months = started.groupBy("user_id", "month").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("begins").alias("more"))
    by_month = Window.partitionBy("user_id").orderBy("month")
    opens = F.when(apart(F.lag("last").over(by_month), F.col("first")), 1).otherwise(0)
    offsets = (months.withColumn("opens", opens).withColumn(
        "until", F.sum(F.col("opens") + F.col("more")).over(by_month.rowsBetween(Window.unboundedPreceding, 0)))
        .select("user_id", "month", "more", (F.col("until") - F.col("more")).alias("number"), (F.col("opens") == 0).alias("goes_on"),
                (F.lead("opens", 1, 1).over(by_month) == 0).alias("stays_on")))
    placed = numbered.join(offsets, ["user_id", "month"]).withColumns(
        {"visit": F.col("number") + F.col("in_month"), "photo_id": F.col("at.photo_id")})

    # a month's photos are together already, so only visits that last into another month have to be brought together
    longer = (F.col("goes_on") & (F.col("in_month") == 0)) | (F.col("stays_on") & (F.col("in_month") == F.col("more")))
    stay = [F.min("at").alias("first"), F.max("at.taken").alias("last_taken"), F.countDistinct("photo_id").alias("photos")]
    within = placed.where(~longer).groupBy("user_id", "month", "visit").agg(*stay).drop("month")
    return (within.unionByName(placed.where(longer).groupBy("user_id", "visit").agg(*stay))
            .select("user_id", "visit", F.col("first.taken").alias("first_taken"), "last_taken", "photos",
                    "first.longitude", "first.latitude"))


def photo_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where photo owners stayed, from when to when, and how many photos they took there.

    Records without finite coordinates or a real time of taking are left out.
    """
    finite = (F.abs("longitude") < float("inf")) & (F.abs("latitude") < float("inf"))
    photos = read_table(spark, tables_dir, "photos").where(F.col("date_taken").rlike(TIME_PATTERN) & finite)
    taken = photos.withColumn("taken", F.concat(F.substring("date_taken", 1, 19), F.lit("Z")).try_cast("timestamp")).where("taken is not null")
    return visits(taken.select("user_id", "photo_id", "longitude", "latitude", "taken"))


PHOTO_VISITS_SQL = f"""
WITH dated AS (
  SELECT DISTINCT user_id, photo_id, longitude, latitude, TRY_CAST(date_taken[1:19] AS TIMESTAMP) AS taken FROM photos
  WHERE isfinite(longitude) AND isfinite(latitude)
    AND regexp_full_match(date_taken, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?')),
steps AS (
  SELECT *, lag(taken) OVER o AS t, lag(longitude) OVER o AS x, lag(latitude) OVER o AS y FROM dated WHERE taken IS NOT NULL
  WINDOW o AS (PARTITION BY user_id ORDER BY taken, photo_id, longitude, latitude)),
cut AS (
  SELECT *, CASE WHEN t IS NULL OR taken - t > INTERVAL {VISIT_BREAK_DAYS} DAY
    OR sqrt((latitude - y) * (latitude - y) + (longitude - x) * (longitude - x)) > {VISIT_DISTANCE_DEG} THEN 1 ELSE 0 END AS begins FROM steps),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY taken, photo_id, longitude, latitude
                              ROWS UNBOUNDED PRECEDING) AS visit FROM cut)
SELECT user_id, CAST(visit AS BIGINT) AS visit, CAST(min(taken) AS TIMESTAMPTZ) AS first_taken, CAST(max(taken) AS TIMESTAMPTZ) AS last_taken,
       count(DISTINCT photo_id) AS photos, first(longitude ORDER BY taken, photo_id, longitude, latitude) AS longitude,
       first(latitude ORDER BY taken, photo_id, longitude, latitude) AS latitude
FROM numbered GROUP BY user_id, visit
"""

# ---------------------------------------------------------------- photos taken nearby

NEARBY_PHOTOS = 5


def nearest_photos(spark: SparkSession, tables_dir: str, k: int = NEARBY_PHOTOS) -> DataFrame:
    """For every photo with finite coordinates, the ``k`` photos taken nearest to it, to show what else is there.

    A photo recorded at several points counts at the one with the least longitude, then latitude.
    """
    finite = (F.abs("longitude") < float("inf")) & (F.abs("latitude") < float("inf"))
    points = (read_table(spark, tables_dir, "photos").where(finite)
              .groupBy("photo_id").agg(F.min(F.struct("longitude", "latitude")).alias("at")).select("photo_id", "at.*"))
    return nearest_neighbours(points, k)


NEAREST_PHOTOS_SQL = f"""
WITH points AS (
  SELECT photo_id, longitude AS x, latitude AS y FROM photos WHERE isfinite(longitude) AND isfinite(latitude)
  QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY longitude, latitude) = 1),
pairs AS (
  SELECT a.photo_id, b.photo_id AS near_photo_id, sqrt((a.y - b.y) * (a.y - b.y) + (a.x - b.x) * (a.x - b.x)) AS distance
  FROM points a JOIN points b ON a.photo_id <> b.photo_id)
SELECT photo_id, CAST(row_number() OVER (PARTITION BY photo_id ORDER BY distance, near_photo_id) AS INTEGER) AS rnk,
       near_photo_id, distance
FROM pairs QUALIFY rnk <= {NEARBY_PHOTOS}
"""
