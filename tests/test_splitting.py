"""Splitting rules: trailing empty pieces dropped, leading and inner ones kept."""

import pytest
from pyspark.sql import functions as F

from tagatlas.functions.parsing import parse_decimal, parse_integer
from tagatlas.functions.splitting import split_fields, split_tags, split_words

TAG_CASES = [
    ("", [""]), ("a,a", ["a", "a"]), ("a,,b", ["a", "", "b"]), (",a", ["", "a"]),
    ("a,,", ["a"]), (",", []), (",,", []), ("a,,b,", ["a", "", "b"]), ("new+york,Sun", ["new+york", "Sun"]),
]
WORD_CASES = [
    ("", [""]), (" ", []), (" a b", ["", "a", "b"]), ("a b ", ["a", "b"]), ("a\u000bb", ["a", "b"]),
    ("a b", ["a b"]), ("\t\f\r", []), ("x  y\r", ["x", "y"]), ("java java test", ["java", "java", "test"]),
]


def _apply(spark, cases, fn):
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_tag_split(spark):
    assert _apply(spark, TAG_CASES, split_tags) == [e for _, e in TAG_CASES]


def test_word_split(spark):
    assert _apply(spark, WORD_CASES, split_words) == [e for _, e in WORD_CASES]


def test_field_split_drops_trailing_tabs(spark):
    cases = [("a\tb\t\t", ["a", "b"]), ("\ta", ["", "a"]), ("\t\t", []), ("", [""])]
    assert _apply(spark, cases, split_fields) == [e for _, e in cases]


def test_null_gives_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(split_tags("s")).first()[0] is None
    assert df.select(F.explode(split_words("s"))).count() == 0


@pytest.mark.parametrize("text,expected", [
    ("12.5", 12.5), (" -3 ", -3.0), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("+Infinity", float("inf")),
    ("abc", None), ("1,25", None), ("12.5.1", None), ("nan", None), ("", None), ("12.5\r", 12.5),
])
def test_decimal_parsing(spark, text, expected):
    value = spark.createDataFrame([(text,)], "s string").select(parse_decimal("s")).first()[0]
    assert value == expected


def test_nan_spelled_so_is_a_number(spark):
    import math
    value = spark.createDataFrame([("NaN",)], "s string").select(parse_decimal("s")).first()[0]
    assert math.isnan(value)


def test_integer_parsing(spark):
    rows = spark.createDataFrame([("42",), (" +7",), ("-1",), ("4.0",), ("99999999999999999999",), ("",)],
                                 "s string").select(parse_integer("s")).collect()
    assert [r[0] for r in rows] == [42, 7, -1, None, None, None]
