"""Groups of linked tags and owners' visits against plain loops; all rows are made up."""

import datetime
import math
import random
import re
from itertools import combinations

from tagatlas.operators.graph import linked_groups
from tagatlas.operators.mining import tag_sets, themes
from tagatlas.plans.travel_queries import visits

RANDOM = random.Random(4)


def _union(pairs):
    first = {}

    def find(x):
        while first.setdefault(x, x) != x:
            x = first[x]
        return x
    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        first[high] = low
    return {x: find(x) for x in list(first)}


def test_linked_groups_equal_union_find(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    hub = [("hub", f"leaf{i}") for i in range(300)]
    some = [(f"r{RANDOM.randrange(300)}", f"r{RANDOM.randrange(300)}") for _ in range(170)]
    edges = [*chain, *hub, *some, some[0][::-1], ("self", "self"), (None, "x")]
    found = linked_groups(spark.createDataFrame(edges, "a string, b string"))
    assert {r["node"]: r["first"] for r in found.collect()} == _union(e for e in edges if None not in e)
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_themes_equal_a_count_of_all_pairs(spark):
    rows = []
    for _ in range(900):
        topic = RANDOM.randrange(40)
        tags = RANDOM.sample([f"t{topic}-{i}" for i in range(5)], RANDOM.choice([0, 1, 2, 4]))
        # one tag is on a third of all photos
        rows.append((",".join([*tags, *tags[:1], *(["everywhere"] if RANDOM.random() < 0.34 else []), ""]),))
    found = themes(tag_sets(spark.createDataFrame(rows, "user_tags string")), 10, 5).collect()
    sets = [set(r[0].split(",")) - {""} for r in rows]
    holding = {tag: {i for i, s in enumerate(sets) if tag in s} for tag in set().union(*sets)}
    links = [(a, b) for a, b in combinations(sorted(t for t, h in holding.items() if len(h) >= 10), 2)
             if 5 * len(holding[a] & holding[b]) >= len(holding[a] | holding[b])]
    expected = _union(links)
    sizes = list(expected.values())
    assert sorted(map(tuple, found)) == sorted((first, tag, len(holding[tag]), sizes.count(first)) for tag, first in expected.items())
    assert len(expected) > 20


def test_visits_equal_a_plain_loop(spark):
    start = datetime.datetime(2010, 1, 1)
    rows = []
    for user in ["a", "b", *["uploader"] * 30]:
        when, x, y = start, 0.0, 0.0
        for _ in range(60):
            when += datetime.timedelta(seconds=RANDOM.choice([0, 3600, 6 * 86400, 7 * 86400, 7 * 86400 + 1]))
            x, y = x + RANDOM.choice([0, 0, 0.6, 1.0, 1.5]), y + RANDOM.choice([0, 0, -0.6])
            rows.append((user, RANDOM.randrange(500), x, y, when))
    rows += RANDOM.choices(rows, k=50)
    taken = spark.createDataFrame(rows, "user_id string, photo_id long, longitude double, latitude double, taken timestamp")
    expected, before = [], None
    for user, when, photo, x, y in sorted({(u, t, p, x, y) for u, p, x, y, t in rows}):
        if before is None or before[0] != user:
            number = 0
        if number == 0 or when - before[1] > datetime.timedelta(days=7) or ((x - before[2])**2 + (y - before[3])**2)**0.5 > 1:
            number += 1
            expected.append([user, number, when, when, set(), x, y])
        expected[-1][3] = when
        expected[-1][4].add(photo)
        before = (user, when, x, y)
    assert sorted(map(tuple, visits(taken).collect())) == sorted((u, n, a, b, len(p), x, y) for u, n, a, b, p, x, y in expected)


VISIT_INPUT = "user_id string, photo_id long, longitude double, latitude double, taken timestamp"


def test_visits_within_a_month_are_not_shuffled_again(spark):
    plan = visits(spark.createDataFrame([], VISIT_INPUT))._jdf.queryExecution().executedPlan().initialPlan()
    while plan.nodeName() != "Union":
        plan = plan.children().head()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan.children().head().toString())
    assert {re.sub(r"#\d+", "", key) for key in keys} == {"user_id, month", "user_id"}


def test_visits_with_repeats_and_missing_values(spark):
    def day(month, number):
        return datetime.datetime(2010, month, number)
    rows = [("a", 1, 1.0, 2.0, day(1, 31)), ("a", 1, 1.0, 2.0, day(1, 31)), ("a", 1, 1.0, 2.0, day(2, 2)), ("a", None, None, 2.0, day(2, 3)),
            ("a", 3, 9.0, 2.0, day(2, 3)), ("b", 7, math.nan, 1.0, day(1, 5)), ("b", 7, math.nan, 1.0, day(1, 5)),
            ("c", 8, -0.0, 0.0, day(1, 5)), (None, 5, 0.0, 0.0, day(1, 1)), ("d", 9, 1.0, 1.0, None)]
    found = sorted(tuple(map(str, row)) for row in visits(spark.createDataFrame(rows, VISIT_INPUT)).collect())
    assert found == [tuple(map(str, row)) for row in [
        ("a", 1, day(1, 31), day(2, 3), 2, 1.0, 2.0), ("b", 1, day(1, 5), day(1, 5), 1, math.nan, 1.0), ("c", 1, day(1, 5), day(1, 5), 1, 0.0, 0.0)]]
