"""Nearest neighbours against a comparison of all pairs; all points are made up."""

import math
import random

import pytest

from tagatlas.operators.neighbours import nearest_neighbours

RANDOM = random.Random(11)


def _all_pairs(points, k):
    rows = []
    for item, x, y in points:
        others = sorted((math.sqrt((y - b) * (y - b) + (x - a) * (x - a)), other) for other, a, b in points if other != item)
        rows += [(item, place, other, distance) for place, (distance, other) in enumerate(others[:k], 1)]
    return sorted(rows)


def _found(spark, points, k):
    return sorted(map(tuple, nearest_neighbours(
        spark.createDataFrame(points, "photo_id long, longitude double, latitude double"), k).collect()))


def test_neighbours_across_cell_edges_and_densities(spark):
    city = [(RANDOM.gauss(0.01, 0.002), RANDOM.gauss(0.01, 0.002)) for _ in range(300)]
    edge = [(RANDOM.choice([-1e-7, 0.0, 1e-7]) + i * 0.25, RANDOM.choice([-1e-9, 0.0])) for i in range(-20, 20)]
    spot = [(12.5, 41.9)] * 250  # a third of all photos at one spot
    wide = [(RANDOM.uniform(-180, 180), RANDOM.uniform(-90, 90)) for _ in range(150)]
    beyond = [(700.0, 0.0), (-9e5, 3.0), (1e9, 1e9), (180.0, 90.0), (-180.0, -90.0), (-0.0, 0.0)]
    places = [*city, *edge, *spot, *wide, *beyond]
    RANDOM.shuffle(places)
    points = [(i, x, y) for i, (x, y) in enumerate(places)]
    assert _found(spark, points, 5) == _all_pairs(points, 5)


@pytest.mark.parametrize("places", [[], [(1.0, 2.0)], [(1.0, 2.0), (1.0, 2.0), (-3.0, 4.0)]])
def test_fewer_points_than_neighbours_asked_for(spark, places):
    points = [(i, x, y) for i, (x, y) in enumerate(places)]
    assert _found(spark, points, 5) == _all_pairs(points, 5)


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def test_lists_of_neighbours_are_not_shuffled(spark):
    points = spark.createDataFrame([(i, i * 0.5, 1.0) for i in range(9)], "photo_id long, longitude double, latitude double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = nearest_neighbours(points, 5)._jdf.queryExecution().executedPlan().initialPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = [node.output().mkString(",") for node in _nodes(plan) if node.nodeName() == "Exchange"]
    assert shuffled
    assert not [columns for columns in shuffled if "nearest" in columns]


def test_an_item_without_a_number_is_nobodys_neighbour(spark):
    points = [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 4.0, 0.0), (4, -0.0, 3.0)]
    assert _found(spark, [*points, (None, 0.0, 0.0)], 5) == _all_pairs(points, 5)
    assert _found(spark, [*points, (None, 1.0, 0.0)], 5) == _all_pairs(points, 5)
