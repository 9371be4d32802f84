"""Tags that go together on photo records: suggestion rules, themes and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators.bursts import item_bursts
from tagatlas.operators.mining import pair_rules, tag_sets, themes
from tagatlas.operators.spellings import ESCAPED_CHARACTER, main_spellings
from tagatlas.operators.tokens import explode_tags
from tagatlas.sources.tables import read_table

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.5


def tag_association_rules(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT,
                          min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Ordered tag pairs (A, B) where records tagged A are often tagged B too."""
    return pair_rules(tag_sets(read_table(spark, tables_dir, "photos")), min_support, min_confidence)


TAG_ASSOCIATION_RULES_SQL = f"""
WITH txn AS MATERIALIZED (
  SELECT row_number() OVER () AS txn, list_distinct(list_filter(string_split(user_tags, ','), lambda t: t <> '')) AS items
  FROM photos),
t AS (SELECT * FROM txn WHERE len(items) > 0),
total AS (SELECT count(*) AS n FROM t),
singles AS (SELECT txn, unnest(items) AS item FROM t),
counts AS (SELECT item, count(*) AS n FROM singles GROUP BY item),
pairs AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS both
  FROM singles a JOIN singles b ON a.txn = b.txn AND a.item <> b.item
  GROUP BY a.item, b.item)
SELECT p.antecedent, p.consequent, p.both, p.both / total.n AS support, p.both / c.n AS confidence
FROM pairs p JOIN counts c ON c.item = p.antecedent, total
WHERE p.both / total.n >= {MIN_SUPPORT} AND p.both / c.n >= {MIN_CONFIDENCE}
"""

# ---------------------------------------------------------------- themes of tags used together

THEME_MIN_PHOTOS = 10
THEME_ONE_IN = 5


def tag_themes(spark: SparkSession, tables_dir: str, min_photos: int = THEME_MIN_PHOTOS,
               one_in: int = THEME_ONE_IN) -> DataFrame:
    """Tags grouped into themes, each named by its first tag.

    Two tags belong together if they share at least one in ``one_in`` of the
    photos that hold either, and so do tags joined by a chain of such pairs.
    """
    found = themes(tag_sets(read_table(spark, tables_dir, "photos")), min_photos, one_in)
    return found.select("theme", F.col("item").alias("tag"), F.col("n").alias("photos"), "theme_size")


TAG_THEMES_SQL = f"""
WITH RECURSIVE txn AS MATERIALIZED (
  SELECT row_number() OVER () AS txn, list_distinct(list_filter(string_split(user_tags, ','), lambda t: t <> '')) AS items
  FROM photos),
singles AS MATERIALIZED (SELECT txn, unnest(items) AS item FROM txn),
counts AS MATERIALIZED (SELECT item, count(*) AS n FROM singles GROUP BY item HAVING count(*) >= {THEME_MIN_PHOTOS}),
frequent AS MATERIALIZED (SELECT txn, item FROM singles SEMI JOIN counts USING (item)),
links AS MATERIALIZED (
  SELECT p.a, p.b FROM (
    SELECT x.item AS a, y.item AS b, count(*) AS both FROM frequent x JOIN frequent y ON x.txn = y.txn AND x.item <> y.item
    GROUP BY x.item, y.item) p JOIN counts c ON c.item = p.a JOIN counts d ON d.item = p.b
  WHERE {THEME_ONE_IN} * p.both >= c.n + d.n - p.both),
reached AS (SELECT a AS tag, a AS other FROM links UNION SELECT r.tag, l.b FROM reached r JOIN links l ON l.a = r.other),
named AS (SELECT tag, min(other) AS theme FROM reached GROUP BY tag)
SELECT theme, tag, n AS photos, count(*) OVER (PARTITION BY theme) AS theme_size FROM named JOIN counts ON item = tag
"""

# ---------------------------------------------------------------- bursts of a tag

def tag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of upload days in which a tag is used far more often than usual, such as festivals or storms."""
    photos = read_table(spark, tables_dir, "photos").where(F.col("date_uploaded").rlike("^[+-]?[0-9]+$"))
    day = F.date_from_unix_date(F.floor(F.col("date_uploaded").try_cast("bigint") / 86400).try_cast("int"))
    dated = photos.select(day.alias("day"), "user_tags").where("day is not null")
    tags = F.array_distinct(F.filter(F.split("user_tags", ",", -1), lambda tag: tag != ""))
    uses = dated.select("day", F.explode(tags).alias("item")).groupBy("item", "day").agg(F.count(F.lit(1)).alias("n"))
    found = item_bursts(uses, dated.groupBy("day").agg(F.count(F.lit(1)).alias("records")))
    return found.select(F.col("item").alias("tag"), "first_day", "last_day", F.col("n").alias("photos"), "weight")


def tag_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag with its most used spelling, so that rankings need not split one tag into several."""
    return main_spellings(explode_tags(read_table(spark, tables_dir, "photos")).where("tag != ''"))


TAG_SPELLINGS_SQL = f"""
WITH used AS (SELECT tag, count(*) AS cnt FROM (SELECT unnest(string_split(user_tags, ',')) AS tag FROM photos) WHERE tag <> '' GROUP BY tag),
plain AS (
  SELECT *, translate(lower(CASE WHEN contains(regexp_replace(tag, '{ESCAPED_CHARACTER}', '', 'gi'), '%') THEN tag
                                 ELSE url_decode(replace(tag, '+', ' ')) END), ' -_', '') AS form FROM used)
SELECT tag, cnt, first(tag) OVER (PARTITION BY form ORDER BY cnt DESC, tag) AS main_tag,
       CAST(sum(cnt) OVER (PARTITION BY form) AS BIGINT) AS total_cnt
FROM plain
"""
