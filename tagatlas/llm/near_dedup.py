"""Near-duplicate texts by MinHash, verified on whole shingle sets, as connected components.

A text becomes its set of distinct word shingles.  Texts with equal sets are
one class from the start.  The least values of many universal hash functions
over a set are dealt into bands; classes that agree on a band may be similar.
Each band's members are compared with one of them: signatures, made of a few
bits of those values, sort out most pairs, and the whole shingle sets decide
the rest.

Members that are still apart then are never paired off with each other.  They
meet only over a shingle among their rarest ones, of which similar sets must
share one, and at places that leave room for enough common shingles.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.components import connected_components
from tagatlas.llm.texts import staged, text_measure, where_among

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
#: Bands, and the hash functions that each has to itself.  Two texts at a similarity of 0.8 meet in a band with a
#: probability of 0.9998, at 0.85 of 0.999999; bands that shared functions would miss many more.
BANDS = 36
BAND_ROWS = 7
#: Hash functions that add two bits each to a text's signature.
HASHES = 128
#: How many standard deviations fewer agreeing signature values than expected at the threshold rule a pair out.
DEVIATIONS = 5
#: Counters for how common shingles are; several shingles may share one, which only costs speed.
COUNTERS = 1 << 17
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """A fixed 64-bit hash per word, computed once per task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_hashes(text: str | None, n: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's ``n``-word shingles.

    Words are runs of anything but space, tab, LF, VT, FF and CR, with A-Z
    lower-cased.  A text of fewer than ``n`` words has one shingle, all its
    words; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(n, len(words))
    rolling = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        rolling = _mixed(rolling * _MIX + values[i:len(values) - size + 1 + i])
    rolling.sort()
    return rolling[np.append(True, rolling[1:] != rolling[:-1])]


def _least_values(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The least value of each hash function ``factor * x + term`` over a set, in 32 bits."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([(values[i:i + 2048] * factors[:, None] + terms[:, None]).min(axis=1)
                   for i in range(0, len(values), 2048)], axis=0)


def _signatures(n: int):
    def start():
        hashes = _WordHashes()
        random = np.random.default_rng(7)
        factors = random.integers(0, 2**31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
        terms = random.integers(0, 2**32, BANDS * BAND_ROWS, np.uint32)
        weights = random.integers(0, 2**63, BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        shifts = np.tile(np.arange(0, 64, 2, dtype=np.uint64), HASHES // 32)

        def measure(text):
            shingles = shingle_hashes(text, n, hashes)
            if not len(shingles):
                return 0, None, None, None, None
            least = _mixed(_least_values(shingles, factors, terms).astype(np.uint64) * _MIX)
            keys = _mixed((least.reshape(BANDS, BAND_ROWS) * weights).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
            bits = ((least[:HASHES] >> np.uint64(40) & np.uint64(3)) << shifts).reshape(-1, 32).sum(axis=1, dtype=np.uint64)
            digest = np.frombuffer(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), np.int64).tolist()
            return len(shingles), *digest, bits.view(np.int64), keys.view(np.int64)
        return lambda texts: [measure(text) for text in texts]
    return start


def _shingle_sets(n: int):
    def start():
        hashes = _WordHashes()
        return lambda texts: [(shingle_hashes(text, n, hashes).view(np.int64),) for text in texts]
    return start


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two classes' sizes and signatures allow the asked similarity."""
    different = F.lit(0)
    for i in range(HASHES // 32):
        bits = a["signature"][i].bitwiseXOR(b["signature"][i])
        different = different + F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    # two different values agree in their two bits by chance one time in four
    share = (1 - percent / 100) * 0.75
    most = HASHES * share + DEVIATIONS * math.sqrt(HASHES * share * (1 - share))
    return ((100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])) & (different <= most))


def _sets(ids: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """``id`` and ``shingles`` of the classes in ``ids``."""
    found = where_among(texts, "row", ids.select("id")).select(F.col("row").alias("id"), "text")
    hashes = text_measure({"hashes": "array<long>"}, _shingle_sets(n))("text")["hashes"]
    return staged(found.select("id", hashes.alias("shingles")), "shingle-sets")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes for which 100 * shared >= percent * all shingles holds."""
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b")), "b")
            .withColumn("_shared", F.size(F.array_intersect("_a", "_b")))
            .where(100 * F.col("_shared") >= percent * (F.size("_a") + F.size("_b") - F.col("_shared"))).select("a", "b"))


def _meeting(labelled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes with different labels that can be similar, judged by their rarest shingles and signatures."""
    counter = F.pmod(F.col("shingle"), F.lit(COUNTERS)).alias("counter")
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy(counter).agg(F.count(F.lit(1)).alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[counts["counter"].to_numpy()] = counts["n"].to_numpy()
    common = sets.sparkSession.sparkContext.broadcast(common)

    def start():
        def rarest(shingles):
            order = np.lexsort((shingles, common.value[shingles % COUNTERS]))
            return shingles[order[:len(shingles) - -(-percent * len(shingles) // 100) + 1]]
        return lambda rows: [(rarest(shingles),) for shingles in rows]

    rare = text_measure({"rare": "array<long>"}, start)(F.col("shingles"))["rare"]
    places = staged(sets.select("id", rare.alias("rare")).join(labelled, "id")
                    .select("id", "label", "one", F.posexplode("rare").alias("place", "shingle")), "rare-shingles")
    x, y = places.alias("x"), places.alias("y")
    room = F.least(F.col("x.one.n") - F.col("x.place"), F.col("y.one.n") - F.col("y.place"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") < F.col("y.label"))
                   & ((100 + percent) * room >= percent * (F.col("x.one.n") + F.col("y.one.n")))
                   & _alike(F.col("x.one"), F.col("y.one"), percent))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("node").alias("id"), "component")


def _classes_by_component(classes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of every class that is similar to another one."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = staged(bands.join(first, "band"), "band-members")
    known = classes.select("id", F.struct("id", "n", "signature").alias("one"))

    pairs = (members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
             .join(known.select(F.col("id").alias("a"), F.col("one").alias("x")), "a")
             .join(known.select(F.col("id").alias("b"), F.col("one").alias("y")), "b"))
    pairs = staged(pairs.where(_alike(F.col("x"), F.col("y"), percent)).select("a", "b"), "likely-pairs")
    links = _similar(pairs, _sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts, n), percent)
    components = staged(_components(links), "components")

    labelled = members.join(components, "id", "left").select("band", "id", F.coalesce("component", "id").alias("label"))
    mixed = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    apart = staged(labelled.join(mixed, "band", "left_semi").select("id", "label").distinct().join(known, "id"), "apart")
    sets = _sets(apart, texts, n)
    links = _similar(staged(_meeting(apart, sets, percent), "likely-pairs"), sets, percent)
    return _components(links.unionByName(components.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def _judged(docs: DataFrame, text: str, doc_id: str, shingle_words: int,
            min_similarity_percent: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` as rows ``(row, doc)``, and for each ``row`` its ``n_shingles``, ``component_id`` and ``kept``."""
    measure = text_measure({"n": "long", "d1": "long", "d2": "long", "signature": "array<long>", "bands": "array<long>"},
                           _signatures(shingle_words))
    rows = staged(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              measure(text).alias("m")), "signatures")
    same_set = ["m.n", "m.d1", "m.d2"]
    classes = staged(rows.where("m.n > 0").groupBy(*same_set).agg(
        F.min("row").alias("id"), F.any_value("m.signature").alias("signature"), F.any_value("m.bands").alias("bands")),
        "shingle-classes")
    texts = rows.select("row", F.col("doc")[text].cast("string").alias("text"))
    components = _classes_by_component(classes, texts, shingle_words, min_similarity_percent)
    labelled = classes.select("n", "d1", "d2", "id").join(components, "id", "left").select(
        "n", "d1", "d2", F.coalesce("component", "id").alias("component"))
    light = rows.select("row", F.col("doc")[doc_id].alias("doc_id"), "m.n", "m.d1", "m.d2")
    grouped = staged(light.join(labelled, ["n", "d1", "d2"], "left")
                     .select("row", "doc_id", "n", F.coalesce("component", "row").alias("component")), "grouped-rows")
    first = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return rows.select("row", "doc"), grouped.join(first, "component").select(
        "row", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"),
        (F.col("first.row") == F.col("row")).alias("kept"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    min_similarity_percent: int = MIN_SIMILARITY_PERCENT, name: str = "near") -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id among the texts linked with a row,
    directly or through others; ``kept`` marks one row of each such group, the
    one with that id.  Texts without words, and nulls, are linked with nothing.
    A null id names a group only if it has no other id.  All columns of
    ``docs`` stay as they are, except that one called ``name`` is replaced.
    """
    rows, near = _judged(docs, text, doc_id, shingle_words, min_similarity_percent)
    near = near.select("row", F.struct("n_shingles", "component_id", "kept").alias(name))
    return rows.join(near, "row").select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != name), name)


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                     min_similarity_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` marks as kept; columns stay as they are and texts where they are."""
    rows, near = _judged(docs, text, doc_id, shingle_words, min_similarity_percent)
    return where_among(rows, "row", near.where("kept").select("row")).select("doc.*")
