"""Raw photo records: 23 tab-separated positional fields per line.

Files carry no header and no quoting.  Lines are cut at every tab with
trailing empty fields dropped; missing fields read as null and fields past
the 23rd are ignored.  Text fields stay verbatim (URL-encoded as delivered);
numeric fields accept only plain decimal spelling after surrounding white
space is dropped, and read as null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.evaluation import with_evaluated_once
from tagatlas.functions.parsing import (
    is_decimal_text, parse_decimal, parse_finite_decimal, parse_integer,
)
from tagatlas.functions.splitting import split_fields

# The 23 fields of a photo record, in file order, with their Spark types.
PHOTO_FIELDS = [
    ("photo_id", "bigint"),
    ("user_id", "string"),
    ("user_nickname", "string"),
    ("date_taken", "string"),
    ("date_uploaded", "string"),
    ("capture_device", "string"),
    ("title", "string"),
    ("description", "string"),
    ("user_tags", "string"),
    ("machine_tags", "string"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("accuracy", "int"),
    ("page_url", "string"),
    ("download_url", "string"),
    ("license_name", "string"),
    ("license_url", "string"),
    ("server_id", "string"),
    ("farm_id", "string"),
    ("secret", "string"),
    ("secret_original", "string"),
    ("extension_original", "string"),
    ("media_marker", "int"),
]
FIELD_INDEX = {name: i for i, (name, _) in enumerate(PHOTO_FIELDS)}
MIN_FIELDS = 12  # a record must reach the latitude field to be usable

# Reasons a line is set aside by strict reading, in the order they are tested.
TOO_FEW_FIELDS = "too_few_fields"
MISSING_COORDINATE = "missing_coordinate"
BAD_COORDINATE = "bad_coordinate"


def field(fields: Column, name: str) -> Column:
    """Raw text of a named field, null when the line is too short."""
    return F.get(fields, FIELD_INDEX[name])


def typed_field(fields: Column, name: str, type_name: str) -> Column:
    raw = field(fields, name)
    if type_name == "string":
        return raw
    if type_name == "double":
        return parse_decimal(raw)
    return parse_integer(raw, type_name)


def with_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_fields``: the line cut at tabs, computed once per row."""
    return with_evaluated_once(df, split_fields(F.col(line)), "_fields")


def parse_photo_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed 23-field records from a column of raw lines, one row per line."""
    fields = F.col("_fields")
    return with_fields(df, line).select(*keep, *[typed_field(fields, n, t).alias(n) for n, t in PHOTO_FIELDS])


def read_photo_records(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read headerless tab-separated record files into the 23 typed fields.

    With ``strict`` the read fails at the first line that strict reading
    rejects (see ``rejection_reason``) instead of giving nulls.
    """
    lines = spark.read.text(path)
    if strict:
        lines = require_all_readable(lines, "value")
    return parse_photo_lines(lines, "value")


def rejection_reason(line: Column, fields: Column | None = None) -> Column:
    """Why strict reading rejects a line, or null when it is accepted.

    ``fields`` may pass the line already cut at tabs.
    """
    fields = split_fields(line) if fields is None else fields
    lon, lat = field(fields, "longitude"), field(fields, "latitude")
    return (F.when(F.coalesce(F.size(fields), F.lit(0)) < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
            .when((lon == "") | (lat == ""), F.lit(MISSING_COORDINATE))
            .when(~is_decimal_text(lon) | ~is_decimal_text(lat), F.lit(BAD_COORDINATE)))


def usable_geotags(df: DataFrame, line: str = "line", keep: tuple[str, ...] = (),
                   finite: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records whose line reaches the latitude field with numeric coordinates.

    Yields ``photo_id``, ``user_tags``, ``longitude``, ``latitude`` and any
    ``extra`` named fields.  With ``finite`` the coordinates must also be
    finite numbers; otherwise NaN and Infinity are kept (they lie in no box).
    """
    fields = F.col("_fields")
    parse = parse_finite_decimal if finite else parse_decimal
    lon = parse(field(fields, "longitude"))
    lat = parse(field(fields, "latitude"))
    cols = [*keep,
            parse_integer(field(fields, "photo_id")).alias("photo_id"),
            *[typed_field(fields, n, dict(PHOTO_FIELDS)[n]).alias(n) for n in extra],
            field(fields, "user_tags").alias("user_tags"),
            lon.alias("longitude"), lat.alias("latitude"), F.size(fields).alias("_n")]
    parsed = with_evaluated_once(with_fields(df, line).select(*cols), F.struct("longitude", "latitude"), "_xy")
    return (parsed.where((F.col("_n") >= MIN_FIELDS) & F.col("_xy.longitude").isNotNull()
                         & F.col("_xy.latitude").isNotNull())
                  .drop("_n", "_xy"))


def quarantine(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected lines with their reason; accepted lines are left out."""
    judged = with_evaluated_once(with_fields(df, line), rejection_reason(F.col(line), F.col("_fields")),
                                 "reason")
    return judged.where(F.col("reason").isNotNull()).select(*keep, "reason")


def require_all_readable(df: DataFrame, line: str = "line") -> DataFrame:
    """Pass lines through, failing the job at the first rejected line."""
    reason = rejection_reason(F.col(line))
    return df.where(F.when(reason.isNotNull(),
                           F.raise_error(F.concat(F.lit("unreadable photo record: "), reason)))
                    .otherwise(F.lit(True)))
