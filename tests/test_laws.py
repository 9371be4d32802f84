"""Laws the counting and ranking queries must keep."""

import os

from pyspark.sql import functions as F

from tagatlas.operators.counting import merge_counts, tag_counts
from tagatlas.operators.ranking import top_k_per_group, with_position
from tagatlas.plans import photo_queries as pq
from tagatlas.plans.count_queries import sort_by_key
from tests.helpers import tables_dir


def _tables(spark, scale="sf0.01"):
    d = tables_dir(scale)
    return (spark.read.parquet(f"{d}/photos.parquet"), spark.read.parquet(f"{d}/country_boxes.parquet"))


def test_staged_equals_one_pass(spark, scratch):
    photos, boxes = _tables(spark)
    one = sorted(tuple(r) for r in pq.top_tags(photos, boxes, 5).collect())
    staged = sorted(tuple(r) for r in pq.staged_top_tags(photos, boxes, os.path.join(scratch, "c"), 5).collect())
    assert one == staged
    rerank = pq.rank_saved_counts(spark, os.path.join(scratch, "c"), 3).collect()
    assert sorted(tuple(r) for r in rerank) == [r for r in one if r[3] <= 3]


def test_result_does_not_depend_on_input_split(spark):
    photos, boxes = _tables(spark)
    base = sorted(tuple(r) for r in pq.top_tags(photos, boxes, 5).collect())
    for parts in (1, 3, 17):
        shuffled = photos.repartition(parts).orderBy(F.rand(parts))
        assert sorted(tuple(r) for r in pq.top_tags(shuffled, boxes, 5).collect()) == base


def test_top_k_is_prefix_of_top_k_plus_one(spark):
    counts = pq.located_tag_counts(*_tables(spark)).cache()
    for k in (1, 2, 5):
        small = {(r["country"], r["rnk"]): (r["tag"], r["cnt"]) for r in top_k_per_group(counts, k).collect()}
        big = {(r["country"], r["rnk"]): (r["tag"], r["cnt"]) for r in top_k_per_group(counts, k + 1).collect()}
        assert all(big[key] == value for key, value in small.items())
        assert all(key in small for key in big if key[1] <= k)


def test_merging_any_split_equals_counting_once(spark):
    photos, boxes = _tables(spark)
    tags = pq.explode_tag_list(pq.locate(photos, boxes), "user_tags", keep=["country"]).cache()
    once = sorted(tuple(r) for r in tag_counts(tags).collect())
    a, b, c = tags.randomSplit([0.2, 0.3, 0.5], seed=11)
    parts = [tag_counts(x) for x in (a, b, c)]
    merged = merge_counts([merge_counts(parts[:2]), parts[2]])
    assert sorted(tuple(r) for r in merged.collect()) == once


def test_global_position_is_a_dense_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(7)
    rows = with_position(df, ["k"], "pos").collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 5001))
    assert [r["k"] for r in sorted(rows, key=lambda r: r["pos"])] == sorted(r["k"] for r in rows)


def test_sort_by_key_uses_byte_order(spark):
    rows = sort_by_key(spark, tables_dir("sf0.01")).collect()
    keys = [(r["country"].encode(), r["tag"].encode()) for r in sorted(rows, key=lambda r: r["pos"])]
    assert keys == sorted(keys)


def test_histogram_matches_counts_and_max_items_keeps_the_top(spark):
    photos, boxes = _tables(spark)
    counts = pq.located_tag_counts(photos, boxes).cache()
    exact = {}
    for r in counts.collect():
        exact.setdefault(r["country"], {})[r["tag"]] = r["cnt"]
    full = {r["country"]: (dict(r["tags"]), r["n_tags"]) for r in pq.histogram(counts).collect()}
    assert {c: m for c, (m, _) in full.items()} == exact
    assert all(n == len(m) for m, n in full.values())
    top2 = {r["country"]: dict(r["tags"]) for r in pq.histogram(counts, max_items=2).collect()}
    ranked = {(r["country"], r["tag"]) for r in top_k_per_group(counts, 2).collect()}
    assert {(c, t) for c, m in top2.items() for t in m} == ranked


def test_tag_trends_match_brute_force(spark):
    from collections import Counter
    photos, boxes = _tables(spark)
    split = 1262304000  # 2010-01-01
    got = {(r["country"], r["direction"], r["rnk"]): (r["tag"], r["cnt_before"], r["cnt_after"])
           for r in pq.tag_trends(spark, tables_dir("sf0.01"), split_at=split).collect()}
    rows = pq.locate(photos, boxes, ("user_tags", "date_uploaded")).collect()
    counts = {"before": Counter(), "after": Counter()}
    for r in rows:
        period = "after" if int(r["date_uploaded"]) >= split else "before"
        for t in _split_tags(r["user_tags"]):
            counts[period][(r["country"], t)] += 1
    n = {p: Counter() for p in counts}
    for p, c in counts.items():
        for (country, _), v in c.items():
            n[p][country] += v
    expected = {}
    for country in set(n["before"]) & set(n["after"]):
        tags = {t for (c, t) in list(counts["before"]) + list(counts["after"]) if c == country}
        scored = []
        for t in tags:
            b, a = counts["before"][(country, t)], counts["after"][(country, t)]
            if a + b >= 5:
                scored.append((a / n["after"][country] - b / n["before"][country], t, b, a))
        for direction, sign in (("rising", 1), ("falling", -1)):
            moved = [s for s in scored if sign * s[0] > 0]
            for i, s in enumerate(sorted(moved, key=lambda s: (-sign * s[0], s[1].encode()))[:5], start=1):
                expected[(country, direction, i)] = (s[1], s[2], s[3])
    assert got == expected


def _split_tags(text):
    """Comma list cut with trailing empty pieces dropped (the record rule)."""
    if text == "":
        return [""]
    pieces = text.split(",")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_top_tags_under_a_hot_country_and_tag(spark):
    from collections import Counter
    boxes = spark.read.parquet(f"{tables_dir('sf0.01')}/country_boxes.parquet")
    centres = [(r["centre_lon"], r["centre_lat"]) for r in boxes.where("min_lon < max_lon AND min_lat < max_lat")
               .orderBy("country_id").limit(12).collect()]
    # made-up records: a third of them at one place with one very common tag
    rows = []
    for i in range(6000):
        lon, lat = centres[0] if i % 3 == 0 else centres[1 + i % 11]
        tags = "hot,hot" if i % 3 == 0 else f"t{i % 17},hot,t{i % 5}"
        rows.append((lon, lat, tags))
    photos = spark.createDataFrame(rows, "longitude double, latitude double, user_tags string").repartition(6)
    got = sorted(tuple(r) for r in pq.top_tags(photos, boxes, 3).collect())
    located = {(r["longitude"], r["latitude"]): r["country"] for r in
               pq.geo.reverse_geocode(photos.select("longitude", "latitude").distinct(), boxes).collect()}
    counts = Counter()
    for lon, lat, tags in rows:
        if located[(lon, lat)] is not None:
            for t in tags.split(","):
                counts[(located[(lon, lat)], t)] += 1
    expected = []
    for country in {c for c, _ in counts}:
        ranked = sorted(((-n, t.encode(), t, n) for (c, t), n in counts.items() if c == country))[:3]
        expected += [(country, t, n, i) for i, (_, _, t, n) in enumerate(ranked, start=1)]
    assert got == sorted(expected)
    plan = pq.top_tags(photos, boxes, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
