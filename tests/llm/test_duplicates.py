"""Duplicate search against brute force over small tables; all texts are made up."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tagatlas.llm import exact_dedup, line_dedup, near_dedup
from tagatlas.llm.texts import where_among

RANDOM = random.Random(5)
WORDS = [f"w{i}" for i in range(3000)]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_equal_texts_share_a_name_even_if_hashes_agree(spark, empty):
    texts = [None, "", "a", "ab" * 50, "ab" * 50, "ab" * 49 + "ba", "é" * 33, "é" * 33, "x" * 8, "x" * 16, "a"]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (None, "a")], "doc_id long, text string").coalesce(2)

    def weak_at_first(block, seed):
        return F.length(block) if seed == 0 else exact_dedup.two_hashes(block, seed)

    for hashed in (exact_dedup.two_hashes, weak_at_first):
        named = exact_dedup.name_texts(docs, "text", {"doc_id": F.col("doc_id"), "text": F.coalesce("text", F.lit(""))},
                                       block_bytes=8, hashed=hashed)
        rows = exact_dedup.mark_copies(named).collect()
        assert len(rows) == 13
        for row in rows:
            same = [r for r in rows if r["text"] == row["text"]]
            assert row["group_size"] == len(same)
            assert row["keep_id"] == max(r["doc_id"] for r in same if r["doc_id"] is not None)
            assert sum(r["kept"] for r in same) == 1
    assert exact_dedup.drop_copies(docs).count() == 7
    assert exact_dedup.drop_copies(empty).count() == 0


def test_rows_are_found_by_number_where_they_are(spark):
    numbers = [None, 0, 1, 7, 8, 32767, 32768, 32769, 65536, (3 << 33) + 5, 1 << 40]
    table = spark.createDataFrame([(n, "bits") for n in numbers], "number long, bits string")
    wanted = spark.createDataFrame([(n,) for n in [None, 0, 8, 8, 9, 32768, (3 << 33) + 5]], "n long")
    found = where_among(table, "number", wanted)
    assert found.columns == table.columns
    assert {r["number"] for r in found.collect()} == {0, 8, 32768, (3 << 33) + 5}
    assert {r["number"] for r in where_among(table, "number", wanted, among=False).collect()} == {
        None, 1, 7, 32767, 32769, 65536, 1 << 40}


def test_copies_are_dropped_without_shuffling_all_texts(spark):
    docs = spark.createDataFrame([(i, f"{i % 50} " * 40) for i in range(60)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        for left in (exact_dedup.drop_copies(docs), near_dedup.drop_near_copies(docs)):
            assert left.count() == 50
            above_texts = left._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
            assert "BroadcastHashJoin" in above_texts and "Exchange" not in above_texts
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_blocks_with_a_repeated_hash_are_compared(spark):
    blocks = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), ("c", 3), ("d", 3)], "block string, hash int")
    compared = exact_dedup._repeated_blocks(blocks, blocks.select("hash")).collect()
    assert sorted(r["block"] for r in compared) == ["b", "b", "c", "d"]


def _shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark, empty):
    texts = [None, "", "One two", "one TWO", " "]
    for _ in range(4):
        base = [RANDOM.choice(WORDS) for _ in range(200)]
        for changes in [0, 0, 1, 2, 3, 4, 6, 8, 10, 12, 5, 5, 5, 5]:
            copy = list(base)
            for _ in range(changes):
                copy[RANDOM.randrange(len(copy))] = RANDOM.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [_shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * shared >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs, shingle_words=3, min_similarity_percent=85).collect()
    assert {r["doc_id"]: r["near"]["component_id"] for r in rows} == dict(enumerate(group))
    assert all(r["near"]["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)
    assert {r["doc_id"] for r in rows if r["near"]["kept"]} == set(group)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_similar_texts_meet_in_a_band_as_often_as_stated():
    measure = near_dedup._signatures(1)()
    missed = 0
    for i in range(5000):
        shared = " ".join(f"{i}.{k}" for k in range(80))  # of 100 different words in both texts
        texts = [" ".join([shared, *(f"{side}{i}.{k}" for k in range(10))]) for side in "ab"]
        a, b = (row[-1] for row in measure(texts))
        missed += not (a == b).any()
    assert missed <= 5  # one is expected


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _similar(a, b):
    if min(len(a), len(b)) < 100:
        least = min(len(a), len(b))
        most = least // 10 if least >= 20 else int(least >= 2)
    else:
        a, b = ([w for w in re.split(r"\s+|([一-鿿])", line) if w] for line in (a, b))
        least = min(len(a), len(b))
        most = int(least ** 0.5) if least >= 256 else least // 16 if least >= 32 else int(least >= 8)
    return abs(len(a) - len(b)) <= most and _distance(a, b) <= most


def test_line_repeats_equal_brute_force(spark, empty):
    lines = ["short", "short", "shorx", " ", "a", "b", "ab", "abc", "xbc", "hort", "sho", "sh", "qsh", "x" * 150, "x" * 151]
    for n in (*range(2, 33, 2), 61, 89, 91, 99, 100, 101, 102, 108, 109):
        line = "".join(RANDOM.choice("abcdefgé ") for _ in range(n - 1)) + "."
        for edits in (0, 1, n // 10 - 1, n // 10, n // 10, n // 10 + 1):
            chars = list(line)
            for at in RANDOM.sample(range(n), max(edits, 0)):
                chars[at] = RANDOM.choice(["x", "", chars[at] + "y"])
            lines.append("".join(chars))
    for n in (8, 9, 15, 31, 32, 33, 47, 48, 49, 90, 255, 256, 257, 290):
        words = [RANDOM.choice(WORDS) + "-word-of-some-length" for _ in range(n)]
        most = int(n ** 0.5) if n >= 256 else max(n // 16, 1)
        for edits in (0, 1, most - 1, most, most, most, most + 1):
            changed = list(words)
            for at in RANDOM.sample(range(n), edits):
                changed[at] = RANDOM.choice(["other", "", f"{changed[at]} more"])
            lines.append(" ".join(w for w in changed if w))
    chinese = [chr(0x4E00 + RANDOM.randrange(3000)) for _ in range(120)]
    lines += ["".join(chinese), "".join(chinese[:50] + chinese[52:]), "".join(chinese[::-1])]
    lines = [line for line in lines if line.strip() or line == " "]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, None)], "doc_id long, text string")
    expected = [(x, y) for x, y in combinations(sorted(set(lines)), 2) if _similar(x, y)]
    assert any(len(x) >= 4000 for x, _ in expected)
    rows = line_dedup.repeated_lines(docs).orderBy("line_no").collect()
    assert len(rows) == len(lines) - 1
    near = {line: set() for line in lines}
    for x, y in expected:
        near[x].add(y)
        near[y].add(x)
    for row in rows:
        line = lines[row["line_no"]]
        before = set(lines[:row["line_no"]])
        assert (row["copies"], row["n_similar"]) == (lines.count(line), len(near[line]))
        assert row["kept"] == (line not in before and not near[line] & before)
    assert line_dedup.repeated_lines(empty).count() == 0


def test_long_lines_are_looked_up_with_few_keys(spark):
    letters = "".join(chr(0x10000 + RANDOM.randrange(900000)) for _ in range(240))
    line = spark.createDataFrame([(1, True, letters, 240, (240, 15))],
                                 "id long, by_words boolean, spelled string, size int, class struct<low: int, edits: int>")
    nearby = line_dedup._keys(line, -F.col("i"), F.least(F.col("i"), F.col("edits") - F.col("i")))
    assert line_dedup._keys(line, F.lit(0), F.lit(0)).count() == 16
    assert nearby.count() < 100  # of 192 places


def test_edited_short_lines_share_two_thirds_of_a_part():
    def read(line, place, length):
        start = place if place >= 0 else len(line) + place
        return line[max(start, 0):max(start + length, 0)]

    def keys(line, thirds):
        return {(choice, read(line, *one), read(line, *other)) for choice, *places in thirds for one, other in [(places[:2], places[2:])]}

    for low, edits in line_dedup.CHAR_CLASSES.items():
        if low < line_dedup.LEAST_IN_PARTS:
            continue
        filed, around = (line_dedup._thirds(low, edits, looking) for looking in (False, True))
        for i in range(2000):
            size = low + i % 10
            longer = [chr(0x4E00 + k) for k in range(size)]  # all different, so that nothing is shared by chance
            even = [(k * size + i // 10 % size) // edits % size for k in range(edits)]
            shorter = list(longer)
            for at in even if i % 2 else RANDOM.sample(range(size), edits):
                shorter[at] = RANDOM.choice(["x", "", "", "x" + shorter[at], shorter[at] + "x"])
            a, b = sorted(("".join(longer), "".join(shorter)), key=len)
            if len(a) >= low:
                assert keys(b, filed) & keys(a, around), (a, b)


def test_unlike_short_lines_seldom_meet(spark):
    syllables = ["the ", "an", "in", "er", "on ", "re", "at", "ed ", "nd", "ha", "th", "ou", "is ", "or", "ti", "es "]
    lines = ["".join(RANDOM.choice(syllables) for _ in range(40))[:80] for _ in range(4000)]  # made up, of few syllables
    spelled = spark.createDataFrame([(i, False, line, len(line)) for i, line in enumerate(lines)],
                                    "id long, by_words boolean, spelled string, size int")
    assert line_dedup._met_lines(spelled).count() < 4000  # of 8 million pairs, 95,000 of which share a ninth of a line
