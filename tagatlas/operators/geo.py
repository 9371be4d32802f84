"""Points against country boxes: box filters, box joins and reverse geocoding.

A box contains a point when ``min <= value <= max`` on both axes: edges
belong to the box, boxes never wrap (``min_lon > max_lon`` contains nothing)
and a null or NaN coordinate lies nowhere.  Among the boxes containing a
point, the winner is the one whose stored centre is nearest by plane
distance in degrees, ``sqrt((centre_lat - lat)^2 + (centre_lon - lon)^2)``,
ties going to the lowest ``country_id``.

Spark has no spatial index, so the joins use a coarse grid.  Every box is
listed under each grid cell it touches, giving one row per cell with the
array of its candidate boxes.  That table is bounded by the grid size times
the number of boxes, and it is broadcast only after the box count has been
checked.  Points then join their own cell on an equality key, so they are
never shuffled, and the exact containment test runs on the few candidates
in the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.evaluation import with_evaluated_once
from tagatlas.functions.parsing import parse_decimal
from tagatlas.sources.regions import BOX_COLUMNS

GRID_DEG = 10.0            # grid cell edge in degrees
MAX_BROADCAST_BOXES = 100_000
_LIMIT = {"lon": 180.0, "lat": 90.0}   

def _cell(c: Column, axis: str, cell_deg: float) -> Column:
    lim = _LIMIT[axis]
    clamped = F.greatest(F.least(c, F.lit(lim)), F.lit(-lim))
    return F.when(c.isNotNull() & ~F.isnan(c), F.floor(clamped / F.lit(cell_deg)))


def _valid_boxes(regions: DataFrame) -> DataFrame:
    ok = (F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat"))
    for c in ("min_lon", "min_lat", "max_lon", "max_lat"):
        ok = ok & ~F.isnan(F.col(c))
    return regions.where(ok)


def box_grid(regions: DataFrame, cell_deg: float = GRID_DEG) -> DataFrame:
    """One row per grid cell: ``_gx, _gy`` and the array ``_boxes`` touching it."""
    box = F.struct("country_id", "country", *BOX_COLUMNS)
    return (_valid_boxes(regions)
            .withColumn("_gx", F.explode(F.sequence(_cell(F.col("min_lon"), "lon", cell_deg),
                                                    _cell(F.col("max_lon"), "lon", cell_deg))))
            .withColumn("_gy", F.explode(F.sequence(_cell(F.col("min_lat"), "lat", cell_deg),
                                                    _cell(F.col("max_lat"), "lat", cell_deg))))
            .groupBy("_gx", "_gy")
            .agg(F.collect_list(box).alias("_boxes")))


def _grid_side(regions: DataFrame, cell_deg: float) -> DataFrame:
    """The cell table, broadcast when the number of boxes is known to be small."""
    grid = box_grid(regions, cell_deg)
    return F.broadcast(grid) if regions.count() <= MAX_BROADCAST_BOXES else grid


def inside(lat: Column, lon: Column, min_lon, min_lat, max_lon, max_lat) -> Column:
    """Closed-box containment; false for null or NaN coordinates."""
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & (lat >= min_lat) & (lat <= max_lat) & (lon >= min_lon) & (lon <= max_lon))


def centre_distance(lat: Column, lon: Column, centre_lat, centre_lon) -> Column:
    """Plane distance in degrees to a stored centre (not great-circle)."""
    dlat = centre_lat - lat
    dlon = centre_lon - lon
    return F.sqrt(dlat * dlat + dlon * dlon)


def with_candidates(df: DataFrame, regions: DataFrame, lat: str = "latitude",
                    lon: str = "longitude", cell_deg: float = GRID_DEG,
                    name: str = "_cands") -> DataFrame:
    """Add ``name``: the containing boxes as ``struct(distance, country_id, country)``.

    The array is empty or null when no box contains the point.  One output
    row per input row; the join is a broadcast hash join on the grid cell.
    """
    lat_c, lon_c = F.col(lat), F.col(lon)
    pts = (df.withColumn("_gx", _cell(lon_c, "lon", cell_deg))
             .withColumn("_gy", _cell(lat_c, "lat", cell_deg)))
    joined = pts.join(_grid_side(regions, cell_deg), ["_gx", "_gy"], "left")
    cands = F.filter(F.col("_boxes"), lambda b: inside(lat_c, lon_c, b["min_lon"], b["min_lat"],
                                                       b["max_lon"], b["max_lat"]))
    ranked = F.transform(cands, lambda b: F.struct(
        centre_distance(lat_c, lon_c, b["centre_lat"], b["centre_lon"]).alias("distance"),
        b["country_id"].alias("country_id"), b["country"].alias("country")))
    return joined.withColumn(name, ranked).drop("_gx", "_gy", "_boxes")


def reverse_geocode(df: DataFrame, regions: DataFrame, lat: str = "latitude",
                    lon: str = "longitude", cell_deg: float = GRID_DEG,
                    distance: str | None = None) -> DataFrame:
    """Add ``country`` and ``country_id`` of the winning box, or nulls.

    Keeps every input row (a left join); with ``distance`` set, also adds the
    winner's distance under that name.
    """
    best = F.array_min(F.col("_cands"))
    out = with_evaluated_once(with_candidates(df, regions, lat, lon, cell_deg), best, "_best")
    cols = [F.col("_best.country").alias("country"), F.col("_best.country_id").alias("country_id")]
    if distance:
        cols.append(F.col("_best.distance").alias(distance))
    return out.select(*[c for c in df.columns if c not in ("country", "country_id")], *cols)


def box_join(df: DataFrame, regions: DataFrame, lat: str = "latitude", lon: str = "longitude",
             cell_deg: float = GRID_DEG) -> DataFrame:
    """One row per (input row, containing box) with ``country, country_id, distance``."""
    out = with_candidates(df, regions, lat, lon, cell_deg)
    return (out.select(*df.columns, F.explode("_cands").alias("_c"))
               .select(*df.columns, F.col("_c.country").alias("country"),
                       F.col("_c.country_id").alias("country_id"),
                       F.col("_c.distance").alias("distance")))


def project_geotags(df: DataFrame, tags: str = "user_tags", lat: str = "latitude", lon: str = "longitude",
                    keep: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Keep ``keep`` columns, the tag list and the coordinates as doubles.

    Text coordinates are parsed strictly (decimal spelling, NaN, Infinity);
    anything else becomes null, or fails the job with ``strict``.  Null
    coordinates stay null either way.
    """
    def as_double(name: str) -> Column:
        c = F.col(name)
        if dict(df.dtypes)[name] == "string":
            parsed = parse_decimal(c)
            if strict:
                return F.when(c.isNotNull() & parsed.isNull(),
                              F.raise_error(F.concat(F.lit(f"not a number in {name}: "), c))).otherwise(parsed)
            return parsed
        return c.cast("double")
    return df.select(*keep, F.col(tags), as_double(lon).alias(lon), as_double(lat).alias(lat))


def drop_unlocated(df: DataFrame, country: str = "country") -> DataFrame:
    """Keep only rows that were given a country."""
    return df.where(F.col(country).isNotNull())


def bbox_filter(df: DataFrame, box: tuple[float, float, float, float], lat: str = "latitude",
                lon: str = "longitude") -> DataFrame:
    """Keep rows inside one box ``(min_lon, min_lat, max_lon, max_lat)``, edges included.

    The predicate is a plain range test, so Parquet scans receive it as
    pushed filters and skip row groups outside the box.
    """
    min_lon, min_lat, max_lon, max_lat = (float(v) for v in box)
    return df.where(inside(F.col(lat), F.col(lon), F.lit(min_lon), F.lit(min_lat),
                           F.lit(max_lon), F.lit(max_lat)))


def region_lookup(df: DataFrame, regions: DataFrame, code: str = "country",
                  strict: bool = False) -> DataFrame:
    """Attach ``country_id`` and the box of the code in column ``code``.

    Codes match exactly (case-sensitive, no trimming); unknown codes get
    nulls, or fail the job with ``strict``.
    """
    dim = regions.select(F.col("country").alias("_code"), "country_id", *BOX_COLUMNS)
    if regions.count() <= MAX_BROADCAST_BOXES:
        dim = F.broadcast(dim)
    out = df.join(dim, F.col(code) == F.col("_code"), "left").drop("_code")
    if strict:
        out = out.where(F.when(F.col("country_id").isNull(),
                               F.raise_error(F.concat(F.lit("unknown country code: "),
                                                      F.coalesce(F.col(code), F.lit("null")))))
                        .otherwise(F.lit(True)))
    return out
