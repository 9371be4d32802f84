"""Property: the Spark split expressions agree with a plain Python statement of the rule."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagatlas.functions.splitting import split_tags, split_words

WS = "[ \t\n\x0b\f\r]+"


def plain_split(text: str, pattern: str) -> list[str]:
    """Cut at every match; drop trailing empty pieces; an empty input is one empty piece."""
    if text == "":
        return [""]
    pieces = re.split(pattern, text)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


tag_text = st.text(alphabet="ab,+%é", max_size=12)
line_text = st.text(alphabet="ab \t\x0b\f\r\n é", max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(tag_text, min_size=1, max_size=40))
def test_tag_split_matches_plain_rule(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select("s", split_tags(F.col("s")).alias("t"))
    for r in rows.collect():
        assert r["t"] == plain_split(r["s"], ","), r["s"]


@settings(max_examples=25, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=40))
def test_word_split_matches_plain_rule(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select("s", split_words(F.col("s")).alias("w"))
    for r in rows.collect():
        assert r["w"] == plain_split(r["s"], WS), repr(r["s"])
