"""Queries over typed photo records and the country box table.

Every query reads ``photos`` and, where it locates records, ``country_boxes``
from a folder of Parquet tables.  A record's country is the containing box
with the nearest stored centre (see ``tagatlas.operators.geo``); its tags are
``user_tags`` cut at commas with trailing empty pieces dropped, counted
verbatim, every occurrence and every repeated record included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.functions.parsing import parse_integer
from tagatlas.operators import geo
from tagatlas.operators.counting import tag_counts, tag_histogram as histogram
from tagatlas.operators.ranking import top_k_per_group
from tagatlas.operators.tokens import explode_tags as explode_tag_list
from tagatlas.plans.reference_sql import (
    LOCATED_PHOTOS_CTE, LOCATED_TAGS_CTE, integer_sql, split_tags_sql, top_k_sql,
)
from tagatlas.session import fresh_path
from tagatlas.sources.count_tables import load_counts, save_counts
from tagatlas.sources.tables import read_table

DEFAULT_K = 5
DEFAULT_BOX = (-30.0, -20.0, 60.0, 55.0)


def _photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "photos")


def _regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_boxes")


def locate(photos: DataFrame, regions: DataFrame, cols: tuple[str, ...] = ("user_tags",)) -> DataFrame:
    """Located records only: ``cols`` plus ``country`` and ``country_id``."""
    needed = list(dict.fromkeys([*cols, "longitude", "latitude"]))
    return geo.drop_unlocated(geo.reverse_geocode(photos.select(*needed), regions))


def located_tag_counts(photos: DataFrame, regions: DataFrame, tags: str = "user_tags",
                       group: tuple[str, ...] = ("country",)) -> DataFrame:
    """Exact (group..., tag) occurrence counts over located records."""
    located = locate(photos, regions, (tags, *[g for g in group if g not in ("country", "country_id")]))
    return tag_counts(explode_tag_list(located, tags, keep=list(group)), list(group))


def top_tags(photos: DataFrame, regions: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most used user tags per country (ties by tag bytes)."""
    return top_k_per_group(located_tag_counts(photos, regions), k).select("country", "tag", "cnt", "rnk")


# ---------------------------------------------------------------- projections

def project_geotags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's id, tags and coordinates (nulls and NaN unchanged)."""
    return _photos(spark, tables_dir).select(
        "photo_id", "user_tags", F.col("longitude").cast("double"), F.col("latitude").cast("double"))


PROJECT_GEOTAGS_SQL = "SELECT photo_id, user_tags, longitude, latitude FROM photos"


def bbox_filter(spark: SparkSession, tables_dir: str, box=DEFAULT_BOX) -> DataFrame:
    """Records inside one box ``(min_lon, min_lat, max_lon, max_lat)``, edges in."""
    photos = _photos(spark, tables_dir).select("photo_id", "user_tags", "longitude", "latitude")
    return geo.bbox_filter(photos, box)


BBOX_FILTER_SQL = """
SELECT photo_id, user_tags, longitude, latitude FROM photos
WHERE longitude BETWEEN -30 AND 60 AND latitude BETWEEN -20 AND 55
  AND NOT isnan(longitude) AND NOT isnan(latitude)
"""


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag occurrence: photo_id, 1-based position, tag."""
    return explode_tag_list(_photos(spark, tables_dir), "user_tags", keep=["photo_id"], pos="pos")


EXPLODE_TAGS_SQL = f"""
SELECT photo_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS tag
FROM (SELECT photo_id, {split_tags_sql('user_tags')} AS t FROM photos)
"""

# ---------------------------------------------------------------- geocoding

def box_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (record, containing box) pair with the distance to the box centre."""
    photos = _photos(spark, tables_dir).select("photo_id", "longitude", "latitude")
    return geo.box_join(photos, _regions(spark, tables_dir)).select(
        "photo_id", "country", "country_id", "distance")


BOX_JOIN_SQL = f"""
WITH {LOCATED_PHOTOS_CTE}
SELECT n.photo_id, c.country, c.country_id, c.distance
FROM candidates c JOIN numbered n USING (_rid)
"""


def reverse_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the country of its winning box, or nulls."""
    photos = _photos(spark, tables_dir).select("photo_id", "longitude", "latitude")
    return geo.reverse_geocode(photos, _regions(spark, tables_dir))


REVERSE_GEOCODE_SQL = f"""
WITH {LOCATED_PHOTOS_CTE}
SELECT photo_id, longitude, latitude, country, country_id FROM located
"""


def drop_unlocated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only records inside some box, with their country."""
    photos = _photos(spark, tables_dir).select("photo_id", "user_tags", "longitude", "latitude")
    return geo.drop_unlocated(geo.reverse_geocode(photos, _regions(spark, tables_dir))).drop("country_id")


DROP_UNLOCATED_SQL = f"""
WITH {LOCATED_PHOTOS_CTE}
SELECT photo_id, user_tags, longitude, latitude, country FROM located WHERE country IS NOT NULL
"""

# ---------------------------------------------------------------- tag counts and rankings

def tag_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per (country, tag) over located records."""
    return located_tag_counts(_photos(spark, tables_dir), _regions(spark, tables_dir))


TAG_COUNTS_SQL = f"WITH {LOCATED_TAGS_CTE} SELECT country, tag, cnt FROM tag_totals"


def top_tags_by_country(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Flagship: the ``k`` most used user tags in each country."""
    return top_tags(_photos(spark, tables_dir), _regions(spark, tables_dir), k)


TOP_TAGS_BY_COUNTRY_SQL = f"WITH {LOCATED_TAGS_CTE} {top_k_sql('tag_totals', DEFAULT_K)}"


def tag_histogram(spark: SparkSession, tables_dir: str, max_items: int | None = None) -> DataFrame:
    """One tag-to-count map per country, with its number of entries."""
    counts = located_tag_counts(_photos(spark, tables_dir), _regions(spark, tables_dir))
    return histogram(counts, max_items=max_items)


def tag_country_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: the number of countries using it and its located occurrences."""
    counts = located_tag_counts(_photos(spark, tables_dir), _regions(spark, tables_dir))
    return counts.groupBy("tag").agg(F.count(F.lit(1)).alias("countries"),
                                     F.sum("cnt").cast("bigint").alias("cnt"))


TAG_COUNTRY_SPREAD_SQL = f"""
WITH {LOCATED_TAGS_CTE}
SELECT tag, count(*) AS countries, CAST(sum(cnt) AS BIGINT) AS cnt FROM tag_totals GROUP BY tag
"""


def top_machine_tags_by_country(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most used machine tags per country."""
    counts = located_tag_counts(_photos(spark, tables_dir), _regions(spark, tables_dir), "machine_tags")
    return top_k_per_group(counts, k).select("country", "tag", "cnt", "rnk")


TOP_MACHINE_TAGS_BY_COUNTRY_SQL = f"""WITH {LOCATED_PHOTOS_CTE},
machine AS (
  SELECT country, unnest({split_tags_sql('machine_tags')}) AS tag FROM located WHERE country IS NOT NULL),
machine_totals AS (SELECT country, tag, count(*) AS cnt FROM machine GROUP BY country, tag)
{top_k_sql('machine_totals', DEFAULT_K)}
"""


def top_tags_by_country_and_media(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most used tags per (country, media_marker)."""
    counts = located_tag_counts(_photos(spark, tables_dir), _regions(spark, tables_dir),
                                group=("country", "media_marker"))
    return top_k_per_group(counts, k, ["country", "media_marker"]).select(
        "country", "media_marker", "tag", "cnt", "rnk")


TOP_TAGS_BY_COUNTRY_AND_MEDIA_SQL = f"""WITH {LOCATED_PHOTOS_CTE},
media AS (
  SELECT country, media_marker, unnest({split_tags_sql('user_tags')}) AS tag
  FROM located WHERE country IS NOT NULL),
media_totals AS (SELECT country, media_marker, tag, count(*) AS cnt FROM media
                 GROUP BY country, media_marker, tag)
{top_k_sql('media_totals', DEFAULT_K, 'country, media_marker', cols='country, media_marker, tag, cnt')}
"""


def upload_year(seconds_text) -> F.Column:
    """Calendar year (UTC) of whole seconds since 1970, or null when not an integer."""
    secs = parse_integer(seconds_text)
    days = F.floor(secs / F.lit(86400)).try_cast("int")
    return F.year(F.date_from_unix_date(days))


def top_tags_by_country_year(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most used tags per country and upload year."""
    photos = _photos(spark, tables_dir).withColumn("year", upload_year(F.col("date_uploaded")))
    photos = photos.where(F.col("year").isNotNull())
    counts = located_tag_counts(photos, _regions(spark, tables_dir), group=("country", "year"))
    return top_k_per_group(counts, k, ["country", "year"]).select(
        "country", F.col("year").cast("int"), "tag", "cnt", "rnk")


TOP_TAGS_BY_COUNTRY_YEAR_SQL = f"""WITH {LOCATED_PHOTOS_CTE},
yearly AS (
  SELECT country,
         CAST(year(make_timestamp(CAST(trim(date_uploaded) AS BIGINT) * 1000000)) AS INTEGER) AS year,
         unnest({split_tags_sql('user_tags')}) AS tag
  FROM located WHERE country IS NOT NULL AND regexp_matches(trim(date_uploaded), '^[+-]?[0-9]+$')),
yearly_totals AS (SELECT country, year, tag, count(*) AS cnt FROM yearly GROUP BY country, year, tag)
{top_k_sql('yearly_totals', DEFAULT_K, 'country, year', cols='country, year, tag, cnt')}
"""


def top_tags_per_user(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most used tags of each owner over all records, located or not."""
    tags = explode_tag_list(_photos(spark, tables_dir), "user_tags", keep=["user_id"])
    return top_k_per_group(tag_counts(tags, "user_id"), k, "user_id").select(
        "user_id", "tag", "cnt", "rnk")


TOP_TAGS_PER_USER_SQL = f"""
WITH user_tags AS (SELECT user_id, unnest({split_tags_sql('user_tags')}) AS tag FROM photos),
user_totals AS (SELECT user_id, tag, count(*) AS cnt FROM user_tags GROUP BY user_id, tag)
{top_k_sql('user_totals', DEFAULT_K, 'user_id', cols='user_id, tag, cnt')}
"""

# ---------------------------------------------------------------- per-country and per-box reports

def photos_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located records and distinct owners per country."""
    located = locate(_photos(spark, tables_dir), _regions(spark, tables_dir), ("user_id",))
    return located.groupBy("country", "country_id").agg(
        F.count(F.lit(1)).alias("photos"), F.countDistinct("user_id").alias("users"))


PHOTOS_PER_COUNTRY_SQL = f"""
WITH {LOCATED_PHOTOS_CTE}
SELECT country, country_id, count(*) AS photos, count(DISTINCT user_id) AS users
FROM located WHERE country IS NOT NULL GROUP BY country, country_id
"""


def photo_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located records and distinct owners by country, upload year and media type, with every subtotal.

    A column that a subtotal runs over is null.  Records without an integer
    upload time are left out.  Records are first counted per owner, so that
    the eight levels of subtotals are made of fewer rows.
    """
    photos = _photos(spark, tables_dir).withColumn("year", upload_year(F.col("date_uploaded")).cast("int"))
    located = locate(photos.where(F.col("year").isNotNull()), _regions(spark, tables_dir), ("year", "media_marker", "user_id"))
    per_owner = located.groupBy("country", "year", "media_marker", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_owner.cube("country", "year", "media_marker").agg(
        F.sum("n").alias("photos"), F.countDistinct("user_id").alias("users")).where("photos is not null")


PHOTO_CUBE_SQL = f"""
WITH {LOCATED_PHOTOS_CTE},
dated AS (
  SELECT country, CAST(year(make_timestamp(CAST(trim(date_uploaded) AS BIGINT) * 1000000)) AS INTEGER) AS year,
         media_marker, user_id
  FROM located WHERE country IS NOT NULL AND regexp_matches(trim(date_uploaded), '^[+-]?[0-9]+$'))
SELECT country, year, media_marker, count(*) AS photos, count(DISTINCT user_id) AS users
FROM dated GROUP BY CUBE (country, year, media_marker) HAVING count(*) > 0
"""


def unlocated_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with no containing box, counted by why: no coordinates, NaN, outside."""
    photos = _photos(spark, tables_dir).select("photo_id", "longitude", "latitude")
    cands = geo.with_candidates(photos, _regions(spark, tables_dir))
    lon, lat = F.col("longitude"), F.col("latitude")
    reason = (F.when(lon.isNull() | lat.isNull(), F.lit("no_coordinates"))
               .when(F.isnan(lon) | F.isnan(lat), F.lit("nan"))
               .otherwise(F.lit("outside")))
    return (cands.where(F.coalesce(F.size("_cands"), F.lit(0)) <= 0)
                 .select(reason.alias("reason"), "photo_id")
                 .groupBy("reason")
                 .agg(F.count(F.lit(1)).alias("photos"),
                      F.countDistinct("photo_id").alias("distinct_photos")))


UNLOCATED_PHOTOS_SQL = f"""
WITH {LOCATED_PHOTOS_CTE}
SELECT CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'no_coordinates'
            WHEN isnan(longitude) OR isnan(latitude) THEN 'nan' ELSE 'outside' END AS reason,
       count(*) AS photos, count(DISTINCT photo_id) AS distinct_photos
FROM located WHERE country IS NULL GROUP BY reason
"""


def ambiguous_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records inside two or more boxes: winner, runner-up and whether a tie decided."""
    photos = _photos(spark, tables_dir).select("photo_id", "longitude", "latitude")
    cands = geo.with_candidates(photos, _regions(spark, tables_dir))
    ordered = F.array_sort(F.col("_cands"))
    first, second = ordered.getItem(0), ordered.getItem(1)
    return (cands.where(F.size("_cands") >= 2)
                 .select("photo_id", F.size("_cands").cast("int").alias("candidates"),
                         first["country"].alias("country"), first["distance"].alias("distance"),
                         second["country"].alias("runner_up"),
                         (second["distance"] == first["distance"]).alias("tied")))


AMBIGUOUS_LOCATIONS_SQL = f"""
WITH {LOCATED_PHOTOS_CTE},
ordered AS (
  SELECT _rid, country, distance,
         row_number() OVER (PARTITION BY _rid ORDER BY distance, country_id) AS place,
         count(*) OVER (PARTITION BY _rid) AS candidates
  FROM candidates)
SELECT n.photo_id, CAST(a.candidates AS INTEGER) AS candidates, a.country, a.distance,
       b.country AS runner_up, b.distance = a.distance AS tied
FROM ordered a JOIN ordered b ON a._rid = b._rid AND a.place = 1 AND b.place = 2
JOIN numbered n ON n._rid = a._rid
"""


def region_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per box: records it contains and records it wins; zeros included."""
    regions = _regions(spark, tables_dir)
    photos = _photos(spark, tables_dir).select("longitude", "latitude")
    cands = geo.with_candidates(photos, regions).where(F.size("_cands") > 0)
    winner = F.array_min("_cands")["country_id"]
    hits = (cands.select(winner.alias("_win"), F.explode("_cands").alias("_c"))
                 .groupBy(F.col("_c.country_id").alias("country_id"))
                 .agg(F.count(F.lit(1)).alias("contained"),
                      F.count(F.when(F.col("_c.country_id") == F.col("_win"), 1)).alias("won")))
    return (regions.select("country", "country_id")
                   .join(hits, "country_id", "left")
                   .select("country", "country_id",
                           F.coalesce("contained", F.lit(0)).cast("bigint").alias("contained"),
                           F.coalesce("won", F.lit(0)).cast("bigint").alias("won")))


REGION_HIT_COUNTS_SQL = f"""
WITH {LOCATED_PHOTOS_CTE},
contained AS (SELECT country_id, count(*) AS n FROM candidates GROUP BY country_id),
won AS (SELECT country_id, count(*) AS n FROM winners GROUP BY country_id)
SELECT b.country, b.country_id, coalesce(c.n, 0) AS contained, coalesce(w.n, 0) AS won
FROM country_boxes b LEFT JOIN contained c USING (country_id) LEFT JOIN won w USING (country_id)
"""

# ---------------------------------------------------------------- record quality

def repeated_photo_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo ids found in two or more records, with their distinct variants.

    Only ids are counted at first, so the wide records travel through the
    shuffle only for ids that repeat.
    """
    photos = _photos(spark, tables_dir)
    repeated = (photos.groupBy("photo_id").agg(F.count(F.lit(1)).alias("copies"))
                      .where(F.col("copies") >= 2))
    variants = (photos.join(repeated.select("photo_id"), "photo_id", "left_semi")
                      .groupBy(*photos.columns).agg(F.count(F.lit(1)).alias("_n")))
    per_id = variants.groupBy("photo_id").agg(F.count(F.lit(1)).alias("variants"),
                                              F.countDistinct("user_tags").alias("tag_variants"))
    return repeated.join(per_id, "photo_id").select("photo_id", "copies", "variants", "tag_variants")


REPEATED_PHOTO_RECORDS_SQL = """
WITH variants AS (SELECT DISTINCT * FROM photos)
SELECT photo_id, c.copies, v.variants, v.tag_variants
FROM (SELECT photo_id, count(*) AS copies FROM photos GROUP BY photo_id HAVING count(*) >= 2) c
JOIN (SELECT photo_id, count(*) AS variants, count(DISTINCT user_tags) AS tag_variants
      FROM variants GROUP BY photo_id) v USING (photo_id)
"""

# ---------------------------------------------------------------- staged ranking

def rank_saved_counts(spark: SparkSession, counts_path: str, k: int = DEFAULT_K) -> DataFrame:
    """Top ``k`` tags per country from a saved counts table alone."""
    return top_k_per_group(load_counts(spark, counts_path), k).select("country", "tag", "cnt", "rnk")


def staged_top_tags(photos: DataFrame, regions: DataFrame, counts_path: str, k: int = DEFAULT_K,
                    mode: str = "errorifexists") -> DataFrame:
    """Save every located (country, tag) count at ``counts_path``, then rank from it.

    Later runs call ``rank_saved_counts`` for any other ``k`` without
    reading photo records again.
    """
    save_counts(located_tag_counts(photos, regions), counts_path, mode)
    return rank_saved_counts(photos.sparkSession, counts_path, k)


def top_tags_staged(spark: SparkSession, tables_dir: str, counts_path: str | None = None,
                    k: int = DEFAULT_K) -> DataFrame:
    """Top ``k`` tags per country by way of a saved (country, tag, cnt) table."""
    return staged_top_tags(_photos(spark, tables_dir), _regions(spark, tables_dir),
                           counts_path or fresh_path(spark, "tag-counts"), k)


TOP_TAGS_STAGED_SQL = TOP_TAGS_BY_COUNTRY_SQL

# ---------------------------------------------------------------- residents and local tags

MIN_LOCAL_COUNT = 5


def user_home_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's home country: where most of their located records lie, and that share.

    Counts are first aggregated per (owner, country), so even a bulk uploader
    reaches the per-owner window as at most one row per country.  Ties go to
    the country code in byte order.
    """
    located = locate(_photos(spark, tables_dir), _regions(spark, tables_dir), ("user_id",))
    per_place = located.groupBy("user_id", "country").agg(F.count(F.lit(1)).alias("photos"))
    owner = Window.partitionBy("user_id")
    ranked = (per_place.withColumn("located", F.sum("photos").over(owner))
                       .withColumn("_r", F.row_number().over(owner.orderBy(F.desc("photos"), "country"))))
    return ranked.where("_r = 1").select(
        "user_id", "country", "photos", F.col("located").cast("bigint").alias("located"),
        (F.col("photos") / F.col("located")).alias("share"))


USER_HOME_COUNTRY_SQL = f"""
WITH {LOCATED_PHOTOS_CTE},
per_place AS (SELECT user_id, country, count(*) AS photos FROM located WHERE country IS NOT NULL
              GROUP BY user_id, country),
ranked AS (SELECT *, sum(photos) OVER (PARTITION BY user_id) AS located,
                  row_number() OVER (PARTITION BY user_id ORDER BY photos DESC, country) AS r FROM per_place)
SELECT user_id, country, photos, CAST(located AS BIGINT) AS located, photos / located AS share
FROM ranked WHERE r = 1
"""


def distinctive_tags(counts: DataFrame, k: int = DEFAULT_K, min_count: int = MIN_LOCAL_COUNT) -> DataFrame:
    """Per country, the ``k`` tags with the highest lift among tags used ``min_count`` times there.

    lift = (cnt / country's tag occurrences) / (tag's occurrences / all
    occurrences).  Country totals are one row per country (bounded by the box
    table) and broadcast; tag totals join on the tag key.
    """
    # one row per country, so the overall total is a window over a bounded table
    country_totals = (counts.groupBy("country").agg(F.sum("cnt").alias("n_country"))
                            .withColumn("n_all", F.sum("n_country").over(Window.partitionBy()).cast("double")))
    tag_totals = counts.groupBy("tag").agg(F.sum("cnt").alias("n_tag"))
    lift = (F.col("cnt") / F.col("n_country")) / (F.col("n_tag") / F.col("n_all"))
    scored = (counts.where(F.col("cnt") >= min_count)
                    .join(F.broadcast(country_totals), "country")
                    .join(tag_totals, "tag")
                    .withColumn("lift", lift))
    w = Window.partitionBy("country").orderBy(F.desc("lift"), F.desc("cnt"), "tag")
    return (scored.withColumn("rnk", F.row_number().over(w).cast("int")).where(F.col("rnk") <= k)
                  .select("country", "tag", "cnt", "lift", "rnk"))


def distinctive_tags_by_country(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Tags used far more in a country than overall: the local vocabulary of each place."""
    return distinctive_tags(located_tag_counts(_photos(spark, tables_dir), _regions(spark, tables_dir)), k)


DISTINCTIVE_TAGS_BY_COUNTRY_SQL = f"""
WITH {LOCATED_TAGS_CTE},
ct AS (SELECT country, sum(cnt) AS n_country FROM tag_totals GROUP BY country),
tt AS (SELECT tag, sum(cnt) AS n_tag FROM tag_totals GROUP BY tag),
n AS (SELECT CAST(sum(cnt) AS DOUBLE) AS n FROM tag_totals),
scored AS (
  SELECT t.country, t.tag, t.cnt, (t.cnt / ct.n_country) / (tt.n_tag / n.n) AS lift
  FROM tag_totals t JOIN ct USING (country) JOIN tt USING (tag), n WHERE t.cnt >= {MIN_LOCAL_COUNT}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY lift DESC, cnt DESC, tag) AS rnk FROM scored)
SELECT country, tag, cnt, lift, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= {DEFAULT_K}
"""

# ---------------------------------------------------------------- monthly rankings

def upload_month(seconds_text) -> F.Column:
    """First day (UTC) of the month of whole seconds since 1970, or null when not an integer."""
    days = F.floor(parse_integer(seconds_text) / F.lit(86400)).try_cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def top_tags_by_country_month(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most used tags per country and upload month, for seasonal tagging."""
    photos = _photos(spark, tables_dir).withColumn("month", upload_month(F.col("date_uploaded")))
    photos = photos.where(F.col("month").isNotNull())
    counts = located_tag_counts(photos, _regions(spark, tables_dir), group=("country", "month"))
    return top_k_per_group(counts, k, ["country", "month"]).select("country", "month", "tag", "cnt", "rnk")


TOP_TAGS_BY_COUNTRY_MONTH_SQL = f"""WITH {LOCATED_PHOTOS_CTE},
monthly AS (
  SELECT country,
         CAST(date_trunc('month', make_timestamp(CAST(trim(date_uploaded) AS BIGINT) * 1000000)) AS DATE) AS month,
         unnest({split_tags_sql('user_tags')}) AS tag
  FROM located WHERE country IS NOT NULL AND regexp_matches(trim(date_uploaded), '^[+-]?[0-9]+$')),
monthly_totals AS (SELECT country, month, tag, count(*) AS cnt FROM monthly GROUP BY country, month, tag)
{top_k_sql('monthly_totals', DEFAULT_K, 'country, month', cols='country, month, tag, cnt')}
"""

# ---------------------------------------------------------------- rising and falling tags

def tag_trends_from_counts(counts: DataFrame, k: int = DEFAULT_K, min_count: int = MIN_LOCAL_COUNT) -> DataFrame:
    """Rising and falling tags per country from (country, period, tag, cnt) counts.

    ``period`` is ``before`` or ``after``.  A tag's share is its count over
    its country's tag occurrences in that period; ``change`` is the share
    after minus the share before.  Tags used ``min_count`` times in both
    periods together are ranked, in countries with tags in both periods.
    """
    totals = (counts.groupBy("country").agg(
        F.sum(F.when(F.col("period") == "before", F.col("cnt"))).alias("n_before"),
        F.sum(F.when(F.col("period") == "after", F.col("cnt"))).alias("n_after"))
        .where(F.col("n_before").isNotNull() & F.col("n_after").isNotNull()))
    per_tag = counts.groupBy("country", "tag").agg(
        F.coalesce(F.sum(F.when(F.col("period") == "before", F.col("cnt"))), F.lit(0)).alias("cnt_before"),
        F.coalesce(F.sum(F.when(F.col("period") == "after", F.col("cnt"))), F.lit(0)).alias("cnt_after"))
    # one row per country: bounded by the box table
    scored = (per_tag.where(F.col("cnt_before") + F.col("cnt_after") >= min_count)
                     .join(F.broadcast(totals), "country")
                     .withColumn("change", F.col("cnt_after") / F.col("n_after") - F.col("cnt_before") / F.col("n_before")))
    out = []
    for direction, order, moved in (("rising", F.desc("change"), "change > 0"), ("falling", F.asc("change"), "change < 0")):
        w = Window.partitionBy("country").orderBy(order, "tag")
        ranked = scored.where(moved).withColumn("rnk", F.row_number().over(w).cast("int")).where(F.col("rnk") <= k)
        out.append(ranked.select("country", F.lit(direction).alias("direction"), "tag",
                                 F.col("cnt_before").cast("bigint"), F.col("cnt_after").cast("bigint"),
                                 "change", "rnk"))
    return out[0].unionByName(out[1])


def tag_trends(spark: SparkSession, tables_dir: str, split_at: int | None = None, k: int = DEFAULT_K,
               min_count: int = MIN_LOCAL_COUNT) -> DataFrame:
    """Tags gaining or losing the most share of each country's tagging across a split time.

    ``split_at`` is in whole seconds since 1970 (upload time); by default it
    is the approximate median upload time of all records with an integer
    upload time (one scalar from a percentile sketch, no geocoding).
    """
    photos = _photos(spark, tables_dir).withColumn("_secs", parse_integer(F.col("date_uploaded")))
    photos = photos.where(F.col("_secs").isNotNull())
    regions = _regions(spark, tables_dir)
    if split_at is None:
        split_at = photos.agg(F.percentile_approx("_secs", 0.5, 10000)).first()[0]
        if split_at is None:
            return spark.createDataFrame([], "country string, direction string, tag string, cnt_before bigint, "
                                             "cnt_after bigint, change double, rnk int")
    dated = photos.withColumn("period", F.when(F.col("_secs") >= F.lit(split_at), "after").otherwise("before"))
    counts = located_tag_counts(dated, regions, group=("country", "period"))
    return tag_trends_from_counts(counts, k, min_count)


START_OF_2010 = 1_262_304_000


def tag_trends_since(spark: SparkSession, tables_dir: str, split_at: int = START_OF_2010, k: int = DEFAULT_K) -> DataFrame:
    """Tags gaining or losing the most share of each country's tagging from a fixed upload time on."""
    return tag_trends(spark, tables_dir, split_at, k)


TAG_TRENDS_SINCE_SQL = f"""
WITH {LOCATED_PHOTOS_CTE},
dated AS (SELECT country, {integer_sql('date_uploaded')} >= {START_OF_2010} AS later, user_tags
          FROM located WHERE country IS NOT NULL),
tags AS (SELECT country, later, unnest({split_tags_sql('user_tags')}) AS tag FROM dated WHERE later IS NOT NULL),
totals AS (SELECT country, count(*) FILTER (NOT later) AS b, count(*) FILTER (later) AS a FROM tags GROUP BY country),
changes AS (
  SELECT country, tag, cnt_before, cnt_after, cnt_after / a - cnt_before / b AS change
  FROM (SELECT country, tag, count(*) FILTER (NOT later) AS cnt_before, count(*) FILTER (later) AS cnt_after
        FROM tags GROUP BY country, tag) JOIN totals USING (country)
  WHERE a > 0 AND b > 0 AND cnt_before + cnt_after >= {MIN_LOCAL_COUNT}),
directed AS (SELECT *, CASE WHEN change > 0 THEN 'rising' ELSE 'falling' END AS direction FROM changes WHERE change <> 0)
SELECT country, direction, tag, cnt_before, cnt_after, change, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY country, direction ORDER BY abs(change) DESC, tag) AS rnk FROM directed)
WHERE rnk <= {DEFAULT_K}
"""

# ---------------------------------------------------------------- where each tag is used

TAG_HOME_K = 3


def tag_home_countries(spark: SparkSession, tables_dir: str, k: int = TAG_HOME_K) -> DataFrame:
    """For each tag, its ``k`` countries by share of the tag's located occurrences.

    Counts are aggregated per (country, tag) first, so even the most common
    tag reaches its window as one row per country.  Ties go to the country
    code in byte order.
    """
    counts = located_tag_counts(_photos(spark, tables_dir), _regions(spark, tables_dir))
    per_tag = Window.partitionBy("tag")
    ranked = (counts.withColumn("_total", F.sum("cnt").over(per_tag))
                    .withColumn("rnk", F.row_number().over(per_tag.orderBy(F.desc("cnt"), "country")).cast("int"))
                    .where(F.col("rnk") <= k))
    return ranked.select("tag", "country", "cnt", (F.col("cnt") / F.col("_total")).alias("share"), "rnk")


TAG_HOME_COUNTRIES_SQL = f"""
WITH {LOCATED_TAGS_CTE},
ranked AS (SELECT *, sum(cnt) OVER (PARTITION BY tag) AS total,
                  row_number() OVER (PARTITION BY tag ORDER BY cnt DESC, country) AS rnk FROM tag_totals)
SELECT tag, country, cnt, cnt / total AS share, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= {TAG_HOME_K}
"""

# ---------------------------------------------------------------- accounts that dominate a place

BULK_SHARE = 0.1


def bulk_uploaders_by_country(spark: SparkSession, tables_dir: str, share: float = BULK_SHARE) -> DataFrame:
    """Owners holding more than ``share`` of a country's located records.

    Per-owner counts are aggregated per (country, owner); country totals are
    one row per country (bounded by the box table) and broadcast, so no task
    ever holds all owners of a country.
    """
    located = locate(_photos(spark, tables_dir), _regions(spark, tables_dir), ("user_id",))
    per_owner = located.groupBy("country", "user_id").agg(F.count(F.lit(1)).alias("photos"))
    totals = per_owner.groupBy("country").agg(F.sum("photos").alias("country_photos"))
    return (per_owner.join(F.broadcast(totals), "country")
                     .withColumn("share", F.col("photos") / F.col("country_photos"))
                     .where(F.col("share") > F.lit(share))
                     .select("country", "user_id", "photos", "country_photos", "share"))


BULK_UPLOADERS_BY_COUNTRY_SQL = f"""
WITH {LOCATED_PHOTOS_CTE},
per_owner AS (SELECT country, user_id, count(*) AS photos FROM located WHERE country IS NOT NULL
              GROUP BY country, user_id),
totals AS (SELECT country, count(*) AS country_photos FROM located WHERE country IS NOT NULL GROUP BY country)
SELECT country, user_id, photos, country_photos, photos / country_photos AS share
FROM per_owner JOIN totals USING (country) WHERE photos / country_photos > {BULK_SHARE}
"""
