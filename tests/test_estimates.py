"""Estimates against exact answers, with the summaries forced to trim."""

from pyspark.sql import functions as F

from tagatlas.operators.counting import tag_counts
from tagatlas.operators.sketches import frequent_items
from tagatlas.operators.tokens import explode_tags, tokenize_words
from tagatlas.plans import estimate_queries as eq
from tagatlas.plans import photo_queries as pq
from tagatlas.plans.text_queries import word_count
from tests.helpers import tables_dir


def test_summary_bounds_with_small_capacity(spark):
    d = tables_dir("sf0.01")
    photos, boxes = spark.read.parquet(f"{d}/photos.parquet"), spark.read.parquet(f"{d}/country_boxes.parquet")
    tags = explode_tags(pq.locate(photos, boxes), "user_tags", keep=["country"]).repartition(5).cache()
    exact = {(r["country"], r["tag"]): r["cnt"] for r in tag_counts(tags).collect()}
    totals = {}
    for (c, _), n in exact.items():
        totals[c] = totals.get(c, 0) + n
    capacity = 4
    summary = frequent_items(tags, "tag", ["country"], capacity).collect()
    assert summary, "summary is empty"
    for r in summary:
        true = exact[(r["country"], r["tag"])]
        assert r["total"] == totals[r["country"]]
        assert r["cnt"] <= true <= r["cnt"] + r["slack"]
        assert r["slack"] <= 5 * totals[r["country"]] / (capacity + 1)


def _check_top_tags(got, counts, share):
    totals, kth = {}, {}
    for (c, _), n in counts.items():
        totals[c] = totals.get(c, 0) + n
    for c in totals:
        ranked = sorted((n for (cc, _), n in counts.items() if cc == c), reverse=True)
        kth[c] = ranked[min(5, len(ranked)) - 1]
    for r in got:
        n = totals[r["country"]]
        true = counts[(r["country"], r["tag"])]
        assert abs(r["cnt_estimate"] - true) <= share * n
        assert true >= kth[r["country"]] - share * n


def test_approx_top_tags_within_bounds(spark):
    d = tables_dir("sf0.01")
    counts = {(r["country"], r["tag"]): r["cnt"] for r in pq.tag_counts_by_country(spark, d).collect()}
    # forced trimming: the error stays under n / (capacity + 1)
    _check_top_tags(eq.approx_top_tags_by_country(spark, d, k=5, capacity=50).collect(), counts, 1 / 51)
    # default capacity: within 0.5% of a country's tags
    _check_top_tags(eq.approx_top_tags_by_country(spark, d, k=5).collect(), counts, 0.005)


def test_heavy_hitter_words(spark):
    d = tables_dir("sf0.01")
    exact = {r["word"]: r["cnt"] for r in word_count(spark, d).collect()}
    n = sum(exact.values())
    got = {r["word"]: r["cnt_estimate"] for r in eq.approx_word_frequency(spark, d).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n
        assert exact[w] <= est <= exact[w] + 0.0001 * n


def test_distinct_users_estimate(spark):
    d = tables_dir("sf0.01")
    exact = {r["country"]: r["users"] for r in pq.photos_per_country(spark, d).collect()}
    est = {r["country"]: r["users_estimate"] for r in eq.approx_distinct_users_per_country(spark, d).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= (2 if n < 40 else 0.05 * n)


def test_sample_is_repeatable_and_a_subset(spark):
    d = tables_dir("sf0.01")
    a = sorted(tuple(r) for r in eq.sampled_tag_counts(spark, d).collect())
    b = sorted(tuple(r) for r in eq.sampled_tag_counts(spark, d).collect())
    assert a == b
    exact = {(r["country"], r["tag"]): r["cnt"] for r in pq.tag_counts_by_country(spark, d).collect()}
    assert all((c, t) in exact for c, t, _ in a)
    assert abs(sum(e for *_, e in a) - sum(exact.values())) <= 0.2 * sum(exact.values())


def test_tokenize_then_count_keeps_totals(spark):
    lines = spark.read.parquet(f"{tables_dir('sf0.01')}/text_lines.parquet")
    words = tokenize_words(lines, "line")
    summary = frequent_items(words, "word", (), 10).collect()
    assert {r["total"] for r in summary} == {words.count()}
    assert all(r["slack"] <= words.count() / 11 * 8 for r in summary)
    assert lines.select(F.count("*")).first()[0] > 0
