"""Hotspot clustering and the tag-to-country classifier."""

from pyspark.sql import functions as F

from tagatlas.operators import geo
from tagatlas.operators.classify import TagCountryModel
from tagatlas.operators.clustering import hotspots
from tagatlas.plans import model_queries as mq
from tests.helpers import tables_dir


def _located(spark, scale="sf0.1"):
    d = tables_dir(scale)
    photos = spark.read.parquet(f"{d}/photos.parquet").select("photo_id", "user_tags", "longitude", "latitude")
    return geo.drop_unlocated(geo.reverse_geocode(photos, spark.read.parquet(f"{d}/country_boxes.parquet")))


def test_hotspots_find_planted_clusters(spark):
    # made-up points: two tight clusters in one group, one in another
    rows = ([("A", 10.0 + i * 1e-4, 20.0) for i in range(50)] + [("A", -30.0, 5.0 + i * 1e-4) for i in range(20)]
            + [("B", 100.0, -40.0)] * 7)
    pts = spark.createDataFrame(rows, "country string, longitude double, latitude double")
    got = {(r["country"], r["hotspot"]): r for r in hotspots(pts, k=2).collect()}
    assert got[("A", 1)]["photos"] == 50 and abs(got[("A", 1)]["centre_lon"] - 10.0025) < 0.01
    assert got[("A", 2)]["photos"] == 20 and abs(got[("A", 2)]["centre_lat"] - 5.001) < 0.01
    assert got[("B", 1)]["photos"] == 7 and ("B", 2) not in got


def test_hotspot_sizes_cover_every_located_record(spark):
    d = tables_dir("sf0.01")
    got = mq.location_hotspots(spark, d).collect()
    per_country = {}
    for r in got:
        per_country[r["country"]] = per_country.get(r["country"], 0) + r["photos"]
    located = {r["country"]: r["count"] for r in _located(spark, "sf0.01").groupBy("country").count().collect()}
    assert per_country == located


def test_classifier_beats_majority_on_held_out_records(spark):
    located = _located(spark).withColumn("fold", F.abs(F.xxhash64("photo_id")) % 5)
    train, test = located.where("fold <> 0"), located.where("fold = 0").withColumn("key", F.monotonically_increasing_id())
    test = test.cache()
    model = TagCountryModel.fit(train)
    pred = model.predict(test.withColumnRenamed("country", "truth"), "key")
    scored = pred.join(test.select("key", F.col("country").alias("truth")), "key")
    accuracy = scored.where(F.col("country") == F.col("truth")).count() / test.count()
    majority = train.groupBy("country").count().orderBy(F.desc("count")).first()["count"] / train.count()
    assert pred.count() == test.count()
    assert accuracy > majority + 0.05, (accuracy, majority)


def test_classifier_predicts_every_record_without_coordinates(spark):
    d = tables_dir("sf0.01")
    photos = spark.read.parquet(f"{d}/photos.parquet")
    missing = mq.without_coordinates(photos).count()
    got = mq.tag_country_classifier(spark, d)
    assert got.count() == missing
    assert got.where(F.col("country").isNull()).count() == 0
