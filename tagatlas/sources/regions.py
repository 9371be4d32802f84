"""Country box tables.

A region table has one row per country code: ``country``, ``country_id``
(the code's 0-based position when all codes are sorted by UTF-8 bytes) and
the box ``min_lon, min_lat, max_lon, max_lat`` with its stored centre
``centre_lon, centre_lat``, all in degrees.  Edges belong to the box and
boxes never wrap, so a box stored with ``min_lon > max_lon`` contains nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators.ranking import with_position

BOX_COLUMNS = ["min_lon", "min_lat", "max_lon", "max_lat", "centre_lon", "centre_lat"]
REGION_COLUMNS = ["country", "country_id", *BOX_COLUMNS]


def number_regions(boxes: DataFrame) -> DataFrame:
    """Give each code its 0-based position in byte order; fail on a repeated code."""
    repeated = boxes.groupBy("country").count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        code = repeated.first()["country"]
        raise ValueError(f"country code {code!r} appears more than once in the region table")
    numbered = with_position(boxes, ["country"], "country_id")
    return numbered.select("country", (F.col("country_id") - 1).cast("int").alias("country_id"),
                           *BOX_COLUMNS)


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Load country boxes from a CSV file with a header row.

    Columns are matched by name; the file needs ``country`` and the six box
    doubles, in any order.  Malformed numbers fail the read.
    """
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    missing = [c for c in ["country", *BOX_COLUMNS] if c not in raw.columns]
    if missing:
        raise ValueError(f"region file lacks columns {missing}")
    boxes = raw.select("country", *[F.col(c).cast("double").alias(c) for c in BOX_COLUMNS])
    return number_regions(boxes)


def write_regions_csv(regions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a region table as headed CSV (country and the six doubles)."""
    (regions.select("country", *BOX_COLUMNS)
            .write.mode(mode).option("header", True).csv(path))
