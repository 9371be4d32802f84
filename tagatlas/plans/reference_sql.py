"""Shared pieces of the DuckDB reference SQL (plain strings, composed below)."""

# Photos numbered once, the boxes containing each one and the winning box.
LOCATED_PHOTOS_CTE = """
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS _rid FROM photos),
candidates AS (
  SELECT n._rid, b.country, b.country_id,
         sqrt((b.centre_lat - n.latitude) * (b.centre_lat - n.latitude)
            + (b.centre_lon - n.longitude) * (b.centre_lon - n.longitude)) AS distance
  FROM numbered n JOIN country_boxes b
    ON n.latitude BETWEEN b.min_lat AND b.max_lat
   AND n.longitude BETWEEN b.min_lon AND b.max_lon
  WHERE NOT isnan(n.latitude) AND NOT isnan(n.longitude)),
winners AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY _rid ORDER BY distance, country_id) = 1),
located AS (
  SELECT n.*, w.country, w.country_id FROM numbered n LEFT JOIN winners w USING (_rid))
"""


def split_tags_sql(col: str) -> str:
    """Comma list to tags, trailing empty pieces dropped."""
    return (f"CASE WHEN {col} <> '' AND rtrim({col}, ',') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, ','), ',') END")


# White space of the record format: space, tab, LF, VT, FF, CR.
WS = "[ \\t\\n\\x0B\\f\\r]"


def split_words_sql(col: str) -> str:
    """Line to words, trailing empty pieces dropped."""
    trimmed = f"regexp_replace({col}, '{WS}+$', '')"
    return (f"CASE WHEN {col} <> '' AND {trimmed} = '' THEN []::VARCHAR[] "
            f"ELSE string_split_regex({trimmed}, '{WS}+') END")


LOCATED_TAGS_CTE = LOCATED_PHOTOS_CTE + f""",
located_tags AS (
  SELECT country, country_id, unnest({split_tags_sql('user_tags')}) AS tag
  FROM located WHERE country IS NOT NULL),
tag_totals AS (
  SELECT country, tag, count(*) AS cnt FROM located_tags GROUP BY country, tag)
"""


def top_k_sql(source: str, k: int, group: str = "country", item: str = "tag",
              cols: str = "country, tag, cnt") -> str:
    """Rank rows of ``source`` by cnt descending, item ascending, within ``group``."""
    return (f"SELECT {cols}, CAST(rnk AS INTEGER) AS rnk FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY cnt DESC, {item}) AS rnk "
            f"FROM {source}) WHERE rnk <= {k}")


def strip_sql(expr: str) -> str:
    """Drop surrounding white space of the record format."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


DECIMAL_RE = "^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"


def decimal_sql(expr: str) -> str:
    """Decimal text (NaN and Infinity allowed) to DOUBLE, else NULL."""
    s = strip_sql(expr)
    return f"CASE WHEN regexp_matches({s}, '{DECIMAL_RE}') THEN TRY_CAST({s} AS DOUBLE) END"


def integer_sql(expr: str, type_name: str = "BIGINT") -> str:
    """Optionally signed digits to an integer, else NULL."""
    s = strip_sql(expr)
    return f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS {type_name}) END"


# Raw lines cut at tabs with trailing empty fields dropped.
LINE_FIELDS_CTE = ("fielded AS (SELECT *, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' "
                   "THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS x "
                   "FROM photo_lines)")
