"""Outlines against exact arithmetic on fractions, and tag spellings against Python's URL decoding; all rows are made up."""

import random
from collections import Counter
from fractions import Fraction
from urllib.parse import unquote_to_bytes

from tagatlas.operators.outlines import outline_join
from tagatlas.operators.spellings import main_spellings

RANDOM = random.Random(5)
OUTLINES = {
    "slanted": [[(0, 0), (8, 2), (10, 9), (3, 7)]],
    "hole": [[(-6, -6), (6, -6), (6, 6), (-6, 6)], [(-2, 0), (0, -2), (2, 0), (0, 2)]],
    "parts": [[(-9, 1), (-5, 1), (-7, 5)], [(1, -9), (5, -9), (3, -5), (3, -7)]],
    "bent": [[(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)]],
    "none": [],
}


def _contains(rings, x, y):
    odd = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, [*ring[1:], *ring[:1]]):
            turn = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            if turn == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
            if (ay > y) != (by > y) and x < ax + Fraction(bx - ax) * (y - ay) / (by - ay):
                odd = not odd
    return odd


def test_points_in_outlines(spark):
    # quarters hit corners and edges often, and are exact in floating point
    places = [(Fraction(RANDOM.randrange(-40, 44), 4), Fraction(RANDOM.randrange(-40, 44), 4)) for _ in range(1500)]
    rows = [(i, float(x), float(y), "?") for i, (x, y) in enumerate(places)]
    odd = [(-1, None, 1.0, "?"), (-2, float("nan"), 1.0, "?"), (-3, 1.0, float("inf"), "?"), (-4, 1.0, 1.0, "?"), (-4, 1.0, 1.0, "?")]
    points = spark.createDataFrame(rows + odd, "photo_id long, longitude double, latitude double, country string")
    expected = Counter((i, name) for i, (x, y) in enumerate(places) for name, rings in OUTLINES.items() if _contains(rings, x, y))
    expected.update((-4, name) for name, rings in OUTLINES.items() if _contains(rings, 1, 1) for _ in range(2))
    for turned in (False, True):
        shapes = [(name, [[(float(x), float(y)) for x, y in (ring[::-1][1:] + ring[::-1][:1] if turned else ring)] for ring in rings])
                  for name, rings in OUTLINES.items()]
        outlines = spark.createDataFrame(shapes, "country string, rings array<array<struct<lon: double, lat: double>>>")
        found = outline_join(points, outlines)
        assert found.columns == ["photo_id", "longitude", "latitude", "country"]
        assert Counter((r["photo_id"], r["country"]) for r in found.collect()) == expected
    assert outline_join(points, outlines.limit(0)).count() == 0


def _plain(tag):
    parts = tag.replace("+", " ")
    try:
        if any(len(p) < 2 or not set(p[:2]) <= set("0123456789abcdefABCDEF") for p in parts.split("%")[1:]):
            raise ValueError("broken escape")
        parts = unquote_to_bytes(parts).decode("utf-8")
    except ValueError:
        parts = tag
    return parts.lower().translate({ord(c): None for c in " -_"})


def test_spellings_of_one_tag(spark):
    tags = ["New+York", "newyork", "newyork", "new-york", "NEW_YORK", "new%20york", "caf%C3%A9", "café", "CAFÉ", "cafe", "caf%E9",
            "caf%e9", "100%", "100%25", "100%2", "%zz", "a%2Bb", "a+b", "ab", "-", "_", "+", "%F0%9F%98%80", "😀", "%ED%A0%80", "%C0%80",
            "%EF%BF%BD", "�", "%F4%90%80%80", "%%41", "%41%", "x" * 20_000 + "%41", "%E2%82", "%e2%82%ac", "€"]
    tags += ["".join(RANDOM.choice(["%", "4", "1", "C3", "%A9", "%C3", "a", "+"]) for _ in range(5)) for _ in range(600)]
    counts = Counter(tags)
    groups = {}
    for tag, cnt in counts.items():
        groups.setdefault(_plain(tag), []).append((-cnt, tag.encode(), tag))
    expected = {(tag, counts[tag], min(group)[2], -sum(g[0] for g in group)) for group in groups.values() for _, _, tag in group}
    found = main_spellings(spark.createDataFrame([(t,) for t in tags], "tag string")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
