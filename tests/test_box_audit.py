"""Box overlap counts from the grid pairing equal a brute-force count over all pairs."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagatlas.plans.region_queries import overlap_counts
from tagatlas.sources.photo_records import read_photo_records

BOX_SCHEMA = ("country string, country_id int, min_lon double, min_lat double, max_lon double, "
              "max_lat double, centre_lon double, centre_lat double")

coord = st.integers(min_value=-40, max_value=40).map(lambda v: v * 5.0)
box = st.tuples(coord, coord, coord, coord)


def brute_force(boxes):
    valid = [(i, b) for i, b in enumerate(boxes) if b[0] <= b[2] and b[1] <= b[3]]
    out = {}
    for i, a in valid:
        n = sum(1 for j, b in valid if j != i and a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3])
        if n:
            out[i] = n
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(box, min_size=1, max_size=25))
def test_overlaps_match_brute_force(spark, boxes):
    rows = [(f"C{i}", i, *b, 0.0, 0.0) for i, b in enumerate(boxes)]
    df = spark.createDataFrame(rows, BOX_SCHEMA)
    got = {r["country_id"]: r["overlaps"] for r in overlap_counts(df, cell_deg=10.0).collect()}
    assert got == brute_force(boxes)


def test_strict_record_read_fails_on_a_bad_line(spark, scratch):
    path = os.path.join(scratch, "records.tsv")
    good = "\t".join(["1", "u", "n", "d", "1262304000", "", "t", "", "a,b", "", "2.5", "3.5"])
    with open(path, "w") as fh:
        # made-up lines: one complete, one cut short
        fh.write(good + "\n" + "2\tshort\n")
    assert read_photo_records(spark, path).count() == 2
    with pytest.raises(Exception, match="too_few_fields"):
        read_photo_records(spark, path, strict=True).collect()
