"""Point-in-box joins and the nearest-centre rule on hand-made boxes."""

import math


from tagatlas.operators import geo
from tagatlas.plans.photo_queries import top_tags

BOX_SCHEMA = ("country string, country_id int, min_lon double, min_lat double, max_lon double, "
              "max_lat double, centre_lon double, centre_lat double")
# Made-up boxes for the test: two overlapping ones, a single point and one crossing the antimeridian.
BOXES = [("WEST", 0, 0.0, 0.0, 10.0, 10.0, 5.0, 5.0), ("EAST", 1, 6.0, 0.0, 16.0, 10.0, 11.0, 5.0),
         ("DOT", 2, 20.0, 20.0, 20.0, 20.0, 20.0, 20.0), ("WRAP", 3, 170.0, -10.0, -170.0, 10.0, 180.0, 0.0)]
PHOTO_SCHEMA = "photo_id bigint, user_tags string, longitude double, latitude double"
# Made-up photo records exercising ties, edges, corners, empty tags and unusable points.
PHOTOS = [(1, "sea,sun", 1.0, 1.0), (2, "sea,sea", 8.0, 5.0), (3, "new+york,Sun", 9.0, 5.0),
          (4, "", 0.0, 0.0), (5, "a,,b,", 16.0, 10.0), (6, ",", 2.0, 2.0), (7, "pin", 20.0, 20.0),
          (8, "reef", 175.0, 0.0), (9, "void", -50.0, -50.0), (10, "odd", float("nan"), 1.0),
          (11, "blank", None, None)]
EXPECTED_COUNTRY = {1: "WEST", 2: "WEST", 3: "EAST", 4: "WEST", 5: "EAST", 6: "WEST", 7: "DOT",
                    8: None, 9: None, 10: None, 11: None}


def _frames(spark):
    return spark.createDataFrame(PHOTOS, PHOTO_SCHEMA), spark.createDataFrame(BOXES, BOX_SCHEMA)


def test_reverse_geocode_hand_made(spark):
    photos, boxes = _frames(spark)
    got = {r["photo_id"]: r["country"] for r in geo.reverse_geocode(photos, boxes).collect()}
    assert got == EXPECTED_COUNTRY


def test_flagship_hand_made_k2(spark):
    photos, boxes = _frames(spark)
    got = sorted(tuple(r) for r in top_tags(photos, boxes, 2).collect())
    assert got == sorted([("DOT", "pin", 1, 1), ("EAST", "", 1, 1), ("EAST", "Sun", 1, 2),
                          ("WEST", "sea", 3, 1), ("WEST", "", 1, 2)])


def test_k_zero_gives_nothing(spark):
    photos, boxes = _frames(spark)
    assert top_tags(photos, boxes, 0).count() == 0


def test_box_join_pairs_and_distance(spark):
    photos, boxes = _frames(spark)
    pairs = {(r["photo_id"], r["country"]): r["distance"] for r in geo.box_join(photos, boxes).collect()}
    assert set(pairs) == {(1, "WEST"), (2, "WEST"), (2, "EAST"), (3, "WEST"), (3, "EAST"), (4, "WEST"),
                          (5, "EAST"), (6, "WEST"), (7, "DOT")}
    assert pairs[(3, "EAST")] == math.sqrt(4.0)


def _brute_force_country(lat, lon, boxes):
    """Every box tested in turn; nearest centre wins, ties to the lowest id."""
    best = None
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        return None
    for b in boxes:
        if b["min_lat"] <= lat <= b["max_lat"] and b["min_lon"] <= lon <= b["max_lon"]:
            d = math.sqrt((b["centre_lat"] - lat) * (b["centre_lat"] - lat)
                          + (b["centre_lon"] - lon) * (b["centre_lon"] - lon))
            if best is None or (d, b["country_id"]) < best[:2]:
                best = (d, b["country_id"], b["country"])
    return best[2] if best else None


def test_geocode_matches_brute_force_for_any_cell_size(spark, data_root):
    photos = spark.read.parquet(f"{data_root}/sf0.01/photos.parquet").select("photo_id", "longitude", "latitude")
    boxes = spark.read.parquet(f"{data_root}/sf0.01/country_boxes.parquet")
    box_rows = boxes.collect()
    points = photos.collect()
    expected = sorted((p["photo_id"], _brute_force_country(p["latitude"], p["longitude"], box_rows) or "")
                      for p in points)
    for cell in (3.0, 10.0, 45.0):
        got = geo.reverse_geocode(photos, boxes, cell_deg=cell).collect()
        assert sorted((r["photo_id"], r["country"] or "") for r in got) == expected


def test_region_lookup_strict_fails_on_unknown_code(spark):
    import pytest
    _, boxes = _frames(spark)
    codes = spark.createDataFrame([("WEST",), ("west",)], "country string")
    loose = {r["country"]: r["country_id"] for r in geo.region_lookup(codes, boxes).collect()}
    assert loose == {"WEST": 0, "west": None}
    with pytest.raises(Exception, match="unknown country code"):
        geo.region_lookup(codes, boxes, strict=True).collect()


def test_bbox_filter_edges_and_inverted(spark):
    photos, _ = _frames(spark)
    assert {r["photo_id"] for r in geo.bbox_filter(photos, (0, 0, 2, 2)).collect()} == {1, 4, 6}
    assert geo.bbox_filter(photos, (10, 0, 0, 10)).count() == 0


def test_plan_is_broadcast_hash_join_without_python(spark, data_root):
    photos = spark.read.parquet(f"{data_root}/sf0.01/photos.parquet")
    boxes = spark.read.parquet(f"{data_root}/sf0.01/country_boxes.parquet")
    plan = top_tags(photos, boxes, 5)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = photos.select("user_tags", "longitude", "latitude")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_tags:string,longitude:double,latitude:double>" in scan


def test_project_geotags_parses_text_coordinates(spark):
    import pytest
    # made-up text coordinates, one malformed
    df = spark.createDataFrame([("a", " 1.5", "2"), ("b", None, "NaN"), ("c", "1,5", "3")],
                               "user_tags string, longitude string, latitude string")
    rows = {r["user_tags"]: r for r in geo.project_geotags(df).collect()}
    assert rows["a"]["longitude"] == 1.5 and rows["a"]["latitude"] == 2.0
    assert rows["b"]["longitude"] is None and math.isnan(rows["b"]["latitude"])
    assert rows["c"]["longitude"] is None
    with pytest.raises(Exception, match="not a number"):
        geo.project_geotags(df, strict=True).collect()


def test_reverse_geocode_equals_box_join_then_min_by(spark, data_root):
    from pyspark.sql import functions as F
    photos = (spark.read.parquet(f"{data_root}/sf0.01/photos.parquet")
                   .select("longitude", "latitude").withColumn("rid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    boxes = spark.read.parquet(f"{data_root}/sf0.01/country_boxes.parquet")
    for cell in (5.0, 10.0, 30.0):
        pairs = geo.box_join(photos, boxes, cell_deg=cell)
        nearest = pairs.groupBy("rid").agg(
            F.min_by("country", F.struct("distance", "country_id")).alias("country"))
        via_pairs = {r["rid"]: r["country"] for r in nearest.collect()}
        direct = {r["rid"]: r["country"] for r in geo.reverse_geocode(photos, boxes, cell_deg=cell).collect()
                  if r["country"] is not None}
        assert via_pairs == direct
