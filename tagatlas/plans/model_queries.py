"""Learned views of the photo records: hotspots and a tag-to-country classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators import geo
from tagatlas.operators.classify import TagCountryModel
from tagatlas.operators.clustering import hotspots
from tagatlas.sources.tables import read_table

HOTSPOTS_PER_COUNTRY = 5


def location_hotspots(spark: SparkSession, tables_dir: str, k: int = HOTSPOTS_PER_COUNTRY) -> DataFrame:
    """Up to ``k`` point clusters per country with centre, size and mean spread."""
    photos = read_table(spark, tables_dir, "photos").select("longitude", "latitude")
    located = geo.drop_unlocated(geo.reverse_geocode(photos, read_table(spark, tables_dir, "country_boxes")))
    return hotspots(located.select("country", "longitude", "latitude"), k)


def without_coordinates(photos: DataFrame) -> DataFrame:
    lon, lat = F.col("longitude"), F.col("latitude")
    return photos.where(lon.isNull() | lat.isNull() | F.isnan(lon) | F.isnan(lat))


def tag_country_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted country of each record without usable coordinates, learned from located ones."""
    photos = read_table(spark, tables_dir, "photos").select("photo_id", "user_tags", "longitude", "latitude")
    located = geo.drop_unlocated(geo.reverse_geocode(photos, read_table(spark, tables_dir, "country_boxes")))
    model = TagCountryModel.fit(located)
    return model.predict(without_coordinates(photos), "photo_id")
