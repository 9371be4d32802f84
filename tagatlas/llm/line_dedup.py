"""Repeated and nearly repeated lines, by a segment-partition edit join.

The longer a line, the more edits it may be away from one that it resembles.
Edits of short lines are counted in characters, those of long lines in words,
so that another name or date is one edit.  To compare them alike, a long line
is spelled with one letter for each of its words.

Lines are classed by length.  A class that allows some edits has one segment
more than that, at fixed places: a similar line holds one of them unchanged,
shifted by no more than the edits before it.  So each distinct line is indexed
by its segments and looked up with the substrings that could equal a segment of
a line as long or slightly longer.  A segment of characters is short, and many
unlike lines hold the same one.  So lines compared by characters are cut into
half as many parts, of which one has a single edit at most, and are looked up by
what two thirds of a part hold.  Lines that meet are compared by their edit
distance.  Everything is made of Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.splitting import WHITESPACE
from tagatlas.llm.texts import staged, where_among

#: Lines from this length on count their edits in words.
LONG_CHARS = 100
#: Classes of lines by their least number of characters or words, with the edits allowed; below the first, none are.
CHAR_CLASSES = {2: 1, 4: 1, 8: 1, 14: 1} | {10 * edits: edits for edits in range(2, 10)}
WORD_CLASSES = {8: 1, 12: 1, 16: 1, 24: 1} | {16 * edits: edits for edits in range(2, 16)}
#: From there on the square root of the number of words: the substrings to look up are about as many as the square of
#: the edits, so that the work for long lines stays in proportion to their text.
MANY_WORDS = 256
#: Lines of fewer characters have segments instead of parts, whose thirds would be too short.
LEAST_IN_PARTS = 20
#: Up to these edits the segments of words are read where they can stand; for more it takes fewer keys to know them by hashes.
FEW_EDITS = 8
#: Up to this many ids (8 MB) are sent to the lines; more are shuffled together with them.
MAX_BROADCAST_IDS = 1_000_000
#: Between words; in scripts that don't part their words each character counts as one.
_BETWEEN_WORDS = r"\s+|(?=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF])"


def _spelled_by_words(line: Column) -> Column:
    """A string with one letter per word, drawn by hash from nearly a million letters."""
    letters = F.transform(F.split(line, _BETWEEN_WORDS), lambda w: F.hex(F.lit(0x10000) + F.pmod(F.xxhash64(w), F.lit(0xF0000))))
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(letters, "000"))), "UTF-32")


def _spellings(line: Column) -> tuple[Column, Column]:
    """``by_chars`` and ``by_words``: a line as it is compared, null where it isn't.

    Lines slightly longer than the short ones have both, as they can resemble a short one.
    """
    short = F.length(line) < LONG_CHARS + CHAR_CLASSES[LONG_CHARS - 10]
    return F.when(short, line).alias("by_chars"), F.when(F.length(line) >= LONG_CHARS, _spelled_by_words(line)).alias("by_words")


def _class(by_words: Column, size: Column) -> Column:
    """``low``, the least size in the class of lines of ``size`` letters, and its ``edits``; null if they have to be equal."""
    def largest(classes: dict[int, int]) -> Column:
        found = F.lit(None)
        for low, edits in sorted(classes.items()):
            found = F.when(size >= low, F.struct(F.lit(low).alias("low"), F.lit(edits).alias("edits"))).otherwise(found)
        return found
    root = F.floor(F.sqrt(size)).cast("int")
    many = F.struct((root * root).alias("low"), root.alias("edits"))
    return F.when(~by_words, largest(CHAR_CLASSES)).when(size < MANY_WORDS, largest(WORD_CLASSES)).otherwise(many)


def _once(lines: DataFrame, name: str, value: Column) -> DataFrame:
    """``lines`` with a column that a one-element generator computes once, however often it is used."""
    return lines.select(*(c for c in lines.columns if c != name), F.explode(F.array(value)).alias(name))


def _key(*held: Column | str) -> Column:
    """A hash of 40 bits, which is shuffled in less space; unlike lines that meet by chance are told apart later."""
    return F.shiftrightunsigned(F.xxhash64(*held), 24).alias("key")


def _keys(lines: DataFrame, least: Column, most: Column) -> DataFrame:
    """``id`` and ``key`` of what stands in each line at the segments of its class, moved by ``least`` to ``most`` letters.

    A segment is known by the least hash among the runs of letters in it, which neighbouring places often share.
    """
    low, edits = F.col("class.low"), F.col("class.edits")
    width = F.floor(low / (edits + 1)).cast("int")
    spare = F.when(F.col("by_words") & (width >= 8), F.floor(width / 3)).otherwise(F.floor(width / 8)).cast("int")
    measured = lines.select("id", "by_words", "size", low.alias("low"), edits.alias("edits"), width.alias("width"), spare.alias("spare"),
                            F.encode("spelled", "UTF-32").alias("letters"))  # four bytes each
    run = F.col("width") - F.col("spare")
    runs = F.transform(F.sequence(F.lit(0), F.col("size") - run), lambda at: F.xxhash64(F.substring("letters", 4 * at + 1, 4 * run)))
    segments = _once(measured, "runs", runs).drop("letters").withColumn("i", F.explode(F.sequence(F.lit(0), "edits")))
    start = F.col("i") * F.col("width")
    moved = F.sequence(start + least, start + F.least(most, F.col("size") - F.col("width") - start))
    held = F.array_distinct(F.transform(moved, lambda at: F.array_min(F.slice("runs", at + 1, F.col("spare") + 1))))
    return (segments.select("id", "by_words", "low", "i", F.explode(held).alias("held"))
            .select("id", _key("by_words", "low", "i", "held")))


def _thirds(low: int, edits: int, around: bool) -> list[tuple[int, int, int, int, int]]:
    """Two of the three thirds of each part of a line: a number for the choice, then the places and lengths to read.

    Counted from the left, the first part with fewer than ``2 * (part + 1)`` edits up to its end has one edit at most,
    and ``2 * part`` stand before it, or one more if it has none.  That leaves two thirds unchanged, moved by no more
    than the edits on either side.  Places are counted from the nearer end of the line, from the right as negative
    numbers.  ``around`` also gives the places to which the thirds can have moved.
    """
    parts = edits // 2 + 1
    width = low // parts
    outer = (width + 1) // 3
    found = []
    for part in range(parts):
        before, after = 2 * part, edits - 2 * part
        from_right = after < before
        start = (part - parts) * width if from_right else part * width
        # how far the first third can have moved, and the last one behind an edit in the part
        first, last = (after, after - 1) if from_right else (before, before + 1)
        for by in range(-first, first + 1) if around else [0]:
            found.append((3 * part, start + by, width - outer, 0, 0))
            found += [(3 * part + 1, start + by, outer, start + width - outer + by + more, outer)
                      for more in ((-1, 0, 1) if around else [0]) if abs(by + more) <= last]
        furthest = max(first, last) if around else 0
        found += [(3 * part + 2, start + outer + by, width - outer, 0, 0) for by in range(-furthest, furthest + 1)]
    return found


def _segments(low: int, edits: int, around: bool) -> list[tuple[int, int, int, int, int]]:
    """The same for whole segments, of which there is one more than edits: one has as many edits before it as segments."""
    width = low // (edits + 1)
    found = []
    for i in range(edits + 1):
        start, moved = (i * width, i) if i <= edits - i else ((i - edits - 1) * width, edits - i)
        found += [(i, start + by, width, 0, 0) for by in (range(-moved, moved + 1) if around else [0])]
    return found


def _has_places(by_words: Column, group: Column) -> Column:
    """Whether lines of a class are looked up by ``_place_keys``."""
    return F.when(by_words, group["edits"] <= FEW_EDITS).otherwise(group["low"] >= LEAST_IN_PARTS)


def _place_keys(lines: DataFrame, around: bool) -> DataFrame:
    """``id`` and ``key`` of what lines hold at the places of their class, in place or also ``around`` it."""
    names = ["choice", "one", "one_length", "other", "other_length"]
    places = F.lit(None)
    classes = [(False, low, _thirds(low, edits, around)) for low, edits in CHAR_CLASSES.items() if low >= LEAST_IN_PARTS]
    classes += [(True, low, _segments(low, edits, around)) for low, edits in WORD_CLASSES.items() if edits <= FEW_EDITS]
    for by_words, low, found in classes:
        listed = F.array(*(F.struct(*map(Column.alias, map(F.lit, place), names)) for place in found))
        places = F.when((F.col("by_words") == by_words) & (F.col("class.low") == low), listed).otherwise(places)

    def held(place: Column, length: Column) -> Column:
        return F.substring("letters", 4 * place + F.when(place < 0, 0).otherwise(1), 4 * length)

    measured = lines.select("id", "by_words", F.col("class.low").alias("low"), F.encode("spelled", "UTF-32").alias("letters"),
                            places.alias("places"))
    keys = F.transform("places", lambda at: _key(
        "by_words", "low", at["choice"], held(at["one"], at["one_length"]), held(at["other"], at["other_length"])))
    return measured.select("id", F.explode(F.array_distinct(keys)).alias("key"))


def _met_lines(spelled: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct lines that share a key, all similar ones among them."""
    own = _once(spelled.where(F.col("by_words") | (F.col("size") < LONG_CHARS)), "class",
                _class(F.col("by_words"), F.col("size"))).where("class is not null")
    # a line slightly longer than the least of its class can resemble lines of the class below
    low = _class(F.col("by_words"), F.col("size"))["low"]
    most = F.when(~F.col("by_words") & (F.col("size") >= LONG_CHARS), LONG_CHARS).otherwise(low) - 1
    below = (_once(_once(spelled, "most", most), "class", _class(F.col("by_words"), F.col("most")))
             .where("class is not null and size - most <= class.edits").drop("most"))
    # the longer line of a pair is found by its segments in place, the shorter one looks around each place
    placed = _has_places(F.col("by_words"), F.col("class"))
    filed = own.unionByName(below)
    index = _keys(filed.where(~placed), F.lit(0), F.lit(0)).unionByName(_place_keys(filed.where(placed), around=False))
    lookups = (_keys(own.where(~placed), -F.col("i"), F.least(F.col("i"), F.col("edits") - F.col("i")))
               .unionByName(_place_keys(own.where(placed), around=True)))
    return (index.withColumnRenamed("id", "a").join(lookups.withColumnRenamed("id", "b"), "key").where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _similar_lines(spelled: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct lines within the edits that the shorter one allows."""
    pairs = staged(_met_lines(spelled), "line-pairs")
    wanted = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "met-lines")
    if wanted.count() <= MAX_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = staged(spelled.join(wanted, "id", "left_semi").select("id", "by_words", "spelled"), "met-texts")
    met = (pairs.join(texts.select(F.col("id").alias("a"), "by_words", F.col("spelled").alias("_a")), "a")
           .join(texts.select(F.col("id").alias("b"), "by_words", F.col("spelled").alias("_b")), ["b", "by_words"]))
    shorter = F.least(F.length("_a"), F.length("_b"))
    return (_once(met.where(F.col("by_words") | (shorter < LONG_CHARS)), "edits", _class(F.col("by_words"), shorter)["edits"])
            .where(F.expr("levenshtein(_a, _b, edits) >= 0")).select("a", "b").distinct())


def repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per line with a visible character: where it stands and whether it repeats an earlier one.

    ``doc_id`` and ``line_no`` (from 0) give the place, ``line_id`` is equal
    for equal lines only, ``copies`` counts them, ``n_similar`` counts the other
    different lines within the edits that the shorter line allows, and ``kept``
    marks lines that neither equal nor resemble one in an earlier place.
    Places are in the order in which the table is read.  It is read twice and
    has to give its rows in the same order, as stored tables do.  Null and empty texts
    have no lines, an empty table gives an empty one, and rows of equal ids
    stay apart.
    """
    split = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text).cast("string"), "\n")).alias("line_no", "line"))
    numbered = split.where(F.btrim("line", F.lit(WHITESPACE)) != "").select(F.monotonically_increasing_id().alias("place"), "*")
    lines = staged(numbered.select("place", "doc_id", "line_no", F.xxhash64("line").alias("h1"),
                                   F.xxhash64(F.lit(1), "line").alias("h2")), "lines")
    # a distinct line is known by its first place
    first = staged(lines.groupBy("h1", "h2").agg(F.min("place").alias("id"), F.count(F.lit(1)).alias("copies")), "first-places")
    classes = staged(where_among(numbered.select("place", "line"), "place", first.select("id")).select(
        F.col("place").alias("id"), *_spellings(F.col("line"))), "distinct-lines")
    spelled = classes.select("id", F.explode(F.array(*(
        F.struct(F.lit(by_words).alias("by_words"), F.col(name).alias("spelled")) for by_words, name in ((False, "by_chars"), (True, "by_words"))
    ))).alias("way")).select("id", "way.*").where("spelled is not null").withColumn("size", F.length("spelled"))
    similar = staged(_similar_lines(spelled), "similar-lines")

    both = similar.select("a", "b").unionByName(similar.select(F.col("b").alias("a"), F.col("a").alias("b")))
    neighbours = both.groupBy("a").agg(F.count(F.lit(1)).alias("n_similar"), F.min("b").alias("nearest"))
    judged = first.join(neighbours, first["id"] == neighbours["a"], "left").select(
        "h1", "h2", F.col("id").alias("line_id"), "copies", F.coalesce("n_similar", F.lit(0)).alias("n_similar"),
        (F.col("nearest").isNull() | (F.col("id") < F.col("nearest"))).alias("leads"))
    return lines.join(judged, ["h1", "h2"]).select(
        "doc_id", "line_no", "line_id", "copies", "n_similar", (F.col("leads") & (F.col("place") == F.col("line_id"))).alias("kept"))
