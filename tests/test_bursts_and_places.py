"""Bursts against a search of all runs, and places against a loop over all boxes; all rows are made up."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from tagatlas.operators import places
from tagatlas.operators.bursts import item_bursts
from tagatlas.operators.places import nearest_place
from tagatlas.sources.tables import staged

RANDOM = random.Random(6)
DAY = datetime.date(2010, 1, 1)


def _best_runs(gains, cost):
    """Runs with the largest total weight, then the fewest days, from all places where one could end."""
    best = [(0.0, 0, [])]
    for end in range(1, len(gains) + 1):
        options = [best[-1]]
        for start in range(end):
            weight = sum(gains[start:end]) - cost
            total, days, runs = best[start]
            options.append((total + weight, days - (end - start), [*runs, (start, end - 1, weight)]))
        top = max(option[0] for option in options)
        best.append(max((o for o in options if o[0] > top - 1e-9), key=lambda o: o[1]))
    return best[-1][2]


def test_bursts_equal_a_search_of_all_runs(spark):
    records = [(DAY + datetime.timedelta(days=2 * i + i % 2), RANDOM.randrange(20, 60)) for i in range(60)]
    uses = []
    for item in range(12):
        planted = range(20, 26) if item % 2 else range(40, 41)
        for i, (day, total) in enumerate(records):
            n = min(total, RANDOM.choice([0, 0, 0, 1]) + (RANDOM.randrange(2, 12) if i in planted else 0))
            uses += [(f"i{item}", day, n)] if n else []
    uses += [("everywhere", day, n) for day, n in records]
    found = item_bursts(spark.createDataFrame(uses, "item string, day date, n long"),
                        spark.createDataFrame(records, "day date, records long")).collect()
    everything = sum(n for _, n in records)
    expected = []
    for item in {u[0] for u in uses} - {"everywhere"}:
        used = {day: n for name, day, n in uses if name == item}
        p = sum(used.values()) / everything
        gains = [used.get(day, 0) * math.log(5) + (d - used.get(day, 0)) * math.log((1 - 5 * p) / (1 - p)) for day, d in records]
        expected += [(item, records[a][0], records[b][0], sum(used.get(day, 0) for day, _ in records[a:b + 1]), pytest.approx(weight))
                     for a, b, weight in _best_runs(gains, math.log(len(records)))]
    assert sorted(map(tuple, found)) == sorted(expected, key=lambda row: row[:3])
    assert len(expected) >= 10


def test_places_equal_a_loop_over_all_boxes(spark):
    def around(x, y, w, h):
        return (x, y, x - w, y - h, x + w, y + h)
    # half of the boxes lie on one spot, some are single points, lines or very large
    boxes = [around(RANDOM.choice([5.0, RANDOM.uniform(-9, 9)]), RANDOM.choice([5.0, RANDOM.uniform(-9, 9)]),
                    RANDOM.choice([0, 0.001, 0.1, 3, 40]), RANDOM.choice([0, 0.02, 0.5])) for _ in range(300)]
    boxes = [(i, *box) for i, box in enumerate([*boxes, *boxes[:20]])] + [(999, 0.0, 0.0, 1.0, 1.0, -1.0, -1.0)]
    points = [(5.0, 5.0)] * 50 + [(RANDOM.uniform(-9, 9), RANDOM.uniform(-9, 9)) for _ in range(200)]
    points += [(box[i], box[j]) for box in boxes[:60] for i, j in ((3, 4), (5, 6), (1, 2))] + [(None, 1.0), (float("nan"), 5.0), (-0.0, 0.0)]
    rows = [(i, *point) for i, point in enumerate(points)]
    found = nearest_place(spark.createDataFrame(rows, "n long, longitude double, latitude double"), spark.createDataFrame(
        boxes, "place_id long, centre_lon double, centre_lat double, min_lon double, min_lat double, max_lon double, max_lat double"))
    expected = {}
    for n, x, y in rows:
        hits = [(math.sqrt((cy - y) * (cy - y) + (cx - x) * (cx - x)), i) for i, cx, cy, west, south, east, north in boxes
                if x is not None and west <= x <= east and south <= y <= north]
        expected[n] = min(hits)[1] if hits else None
    assert {r["n"]: r["place_id"] for r in found.collect()} == expected
    assert found.count() == len(rows)


def test_few_boxes_are_left_where_many_overlap(spark):
    boxes = [(i, x, y, x - 0.4, y - 0.4, x + 0.4, y + 0.4, 10, 0, 0)
             for i, (x, y) in enumerate((RANDOM.uniform(0.45, 0.55), RANDOM.uniform(0.45, 0.55)) for _ in range(1000))]
    points = [(RANDOM.uniform(0.45, 0.55), RANDOM.uniform(0.45, 0.55)) for _ in range(200)]
    filed = places._split_crowded(
        spark.createDataFrame(boxes, "place_id long, centre_lon double, centre_lat double, min_lon double, min_lat double, "
                                     "max_lon double, max_lat double, _level int, _gx long, _gy long"),
        spark.createDataFrame(points, "_x double, _y double"))
    grids = [tuple(row) for row in filed.select("_level", "_splits").distinct().collect()]
    pairs = places._looked_up(spark.createDataFrame(points, "_x double, _y double"), grids).join(
        filed, ["_level", "_splits", "_gx", "_gy"]).select("_x", "_y", "place_id").collect()
    assert len(pairs) < 40 * (200 + 1000)  # of 200 * 1000
    for x, y in points:
        nearest = min(boxes, key=lambda box: math.dist(box[1:3], (x, y)))[0]
        assert (x, y, nearest) in pairs


def _boxes_in_one_spot(spark, widths):
    boxes = [(i, x, y, x - w, y - w, x + w, y + w) for i, (x, y, w) in enumerate(
        (RANDOM.uniform(0.45, 0.55), RANDOM.uniform(0.45, 0.55), RANDOM.choice(widths)) for _ in range(400))]
    return spark.createDataFrame(boxes, "place_id long, centre_lon double, centre_lat double, min_lon double, min_lat double, "
                                        "max_lon double, max_lat double")


def test_boxes_are_shuffled_before_they_are_copied_into_split_cells(spark, monkeypatch):
    written, filed = [], []
    monkeypatch.setattr(places, "staged", lambda df, name: written.append((name, df)) or staged(df, name))
    split = places._split_crowded
    monkeypatch.setattr(places, "_split_crowded", lambda *tables: filed.append(split(*tables)) or filed[0])
    points = [(RANDOM.uniform(0.45, 0.55), RANDOM.uniform(0.45, 0.55)) for _ in range(300)]
    nearest_place(spark.createDataFrame(points, "longitude double, latitude double"), _boxes_in_one_spot(spark, [0.01, 0.1])).collect()
    joins = [df._jdf.queryExecution().optimizedPlan() for name, df in written if name == "filed-places"][1:]
    assert len(joins) > 2
    for plan in joins:
        while plan.nodeName() != "Join":
            plan = plan.children().head()
        assert "Generate" not in plan.children().head().toString()
    sizes = [row["_level"] - 2 * row["_splits"] for row in filed[0].select("_level", "_splits").distinct().collect()]
    assert len(sizes) == len(set(sizes))  # points are looked up once per size of cells


def test_places_with_empty_tables_and_missing_values(spark):
    boxes = _boxes_in_one_spot(spark, [0.1])
    points = spark.createDataFrame([(1, 0.5, 0.5), (1, 0.5, 0.5), (2, None, 0.5), (3, 0.5, float("nan")), (None, 0.5, 0.5)],
                                   "n long, longitude double, latitude double")
    assert nearest_place(points.limit(0), boxes).count() == 0
    assert [row["place_id"] for row in nearest_place(points, boxes.limit(0)).collect()] == [None] * 5
    no_corner = boxes.limit(1).withColumn("max_lon", F.lit(None).cast("double")).withColumn("place_id", F.lit(-1).cast("long"))
    found = nearest_place(points, boxes.unionByName(boxes).unionByName(no_corner)).collect()
    nearest = min(boxes.collect(), key=lambda b: (math.dist((b["centre_lon"], b["centre_lat"]), (0.5, 0.5)), b["place_id"]))["place_id"]
    assert sorted((str(row["n"]), row["place_id"]) for row in found) == [
        ("1", nearest), ("1", nearest), ("2", None), ("3", None), ("None", nearest)]
