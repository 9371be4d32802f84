"""Map tiles, moves between countries, tag trends and the word index on rows worked out by hand."""

import datetime
import os

import pytest
from pyspark.errors import AnalysisException

from tagatlas.plans.index_queries import keywords, look_up, save_word_index
from tagatlas.plans.photo_queries import tag_trends_from_counts
from tagatlas.plans.travel_queries import country_moves, map_tiles


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_tiles_at_the_edges_of_the_map(spark):
    photos = spark.createDataFrame(
        [("a", 180.0, 90.0), ("a", 180.0, 90.0), ("b", -180.0, -90.0), ("b", 0.0, 0.0), ("c", float("nan"), 0.0),
         ("c", 0.0, None), ("c", 180.5, 0.0)], "user_id string, longitude double, latitude double")
    assert _rows(map_tiles(photos, 1)) == [(0, 0, 0, 4, 2), (1, 0, 1, 1, 1), (1, 1, 0, 2, 1), (1, 1, 1, 1, 1)]


def test_moves_within_and_across_days(spark):
    def at(day, hour):
        return datetime.datetime(2012, 5, day, hour)

    located = spark.createDataFrame(
        [("u", 1, at(1, 9), "AA", 1), ("u", 2, at(1, 10), "BB", 2), ("u", 2, at(1, 10), "BB", 2),
         ("u", 3, at(3, 1), "BB", 2), ("u", 4, at(9, 1), "AA", 1), ("u", 5, at(9, 2), "BB", 2), ("v", 6, at(2, 1), "AA", 1),
         ("w", 7, at(2, 1), "AA", 1), ("w", 8, at(2, 1), "BB", 2)],
        "user_id string, photo_id long, taken timestamp, country string, country_id int")
    assert _rows(country_moves(located)) == [("AA", "BB", 3, 2), ("BB", "AA", 1, 1)]


def test_a_tag_ranks_only_in_the_direction_it_moved(spark):
    counts = spark.createDataFrame(
        [("AA", "before", "old", 6), ("AA", "before", "same", 6), ("AA", "after", "new", 6), ("AA", "after", "same", 6)],
        "country string, period string, tag string, cnt long")
    assert [row[1:3] for row in _rows(tag_trends_from_counts(counts, 5))] == [("falling", "old"), ("rising", "new")]


def test_keywords_skip_words_of_every_file(spark):
    lines = spark.createDataFrame([("f", 1, "the cat cat"), ("g", 2, "the dog"), ("h", 3, "the")],
                                  "file_name string, line_id long, line string")
    assert [row[:4] for row in _rows(keywords(lines))] == [("f", "cat", 2, 1), ("g", "dog", 1, 1)]


def test_word_index_counts_lines_and_never_overwrites(spark, scratch):
    lines = spark.createDataFrame([("f", 7, "b a b"), ("f", 3, "b"), ("g", 1, ""), ("g", 2, "  ")],
                                  "file_name string, line_id long, line string")
    path = os.path.join(scratch, "index")
    save_word_index(lines, path)
    assert _rows(look_up(spark, path, "b")) == [("b", "f", 3, 2, 3)]
    assert _rows(look_up(spark, path, "")) == [("", "g", 1, 1, 1)]
    with pytest.raises(AnalysisException):
        save_word_index(lines, path)
