"""How far the word use of each source is from that of the other sources in its language.

Every source has a smoothed share for each term of its language.  Two sources
are compared term by term, but only the terms that either uses are ever
touched: all terms absent from both have the same two shares.  The vocabulary
is dealt into ranges, so that a source is a few short arrays of sorted term
ids and shares, and a pair of sources is priced range by range, in both
directions at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.llm.texts import staged

#: A term counts if this many documents of its language hold it.
MIN_DOCUMENTS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Shares are whole numbers of this part of one.
SHARE_UNIT = 1_000_000_000
#: About how many terms of a language one range holds.
RANGE_TERMS = 8192
_CHUNK = 1 << 20
#: A-Z becomes a-z, other ASCII characters but letters become spaces, all else stays.
_TERM_BYTES = bytes(b if b >= 0x80 else b | 0x20 if chr(b).isalpha() else 0x20 for b in range(256))


def terms(text: str | None) -> Iterator[list[bytes]]:
    """A text's terms, runs of letters and non-ASCII characters with A-Z lower-cased, in lists of bounded size."""
    plain = (text or "").encode("utf-8", "replace").translate(_TERM_BYTES)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + _CHUNK)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups: dict = defaultdict(lambda: (Counter(), Counter()))
        for lang, source, text in zip(*(column for column in batch.columns), strict=True):
            found: Counter = Counter()
            for part in terms(text.as_py()):
                found.update(part)
            counts, documents = groups[lang.as_py(), source.as_py()]
            counts.update(found)
            documents.update(found.keys())
        for (lang, source), (counts, documents) in groups.items():
            names = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names), pa.string()), pa.array([source] * len(names), pa.string()),
                 pa.array([name.decode() for name in names], pa.string()),
                 pa.array([counts[name] for name in names], pa.int64()),
                 pa.array([documents[name] for name in names], pa.int64())], names=["lang", "source", "term", "n", "documents"])


def _share(n: Column, total: Column) -> Column:
    """``1 + floor(SHARE_UNIT * (n + 1) / total)``, exact at any size."""
    scaled = (n + 1).cast("decimal(20,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, F.greatest(total, F.lit(1)).cast("decimal(20,0)"))


def _gap(own: Column, other: Column) -> Column:
    return F.call_function("div", (own - other) * (own - other), other)


def _gaps(own: np.ndarray, other: np.ndarray | int) -> int:
    return int(((own - other) ** 2 // other).sum())


def price_pair(a: np.ndarray, a_shares: np.ndarray, a_absent: int, b: np.ndarray, b_shares: np.ndarray,
               b_absent: int) -> tuple[int, int, int]:
    """Gaps of ``a`` to ``b`` and of ``b`` to ``a`` over the terms that either holds, and the number of these.

    ``a`` and ``b`` are sorted term ids; ``*_absent`` is the share of a term that the source lacks.
    """
    if len(a) > len(b):
        back, forth, either = price_pair(b, b_shares, b_absent, a, a_shares, a_absent)
        return forth, back, either
    # the lookups are sorted, so that each search starts where the last one ended
    places = np.searchsorted(b, a)
    common = np.zeros(len(a), bool)
    inside = places < len(b)
    common[inside] = b[places[inside]] == a[inside]
    met = places[common]
    only_b = np.ones(len(b), bool)
    only_b[met] = False
    own, other = a_shares[common], b_shares[met]
    forth = _gaps(own, other) + _gaps(a_shares[~common], b_absent) + _gaps(np.int64(a_absent), b_shares[only_b])
    back = _gaps(other, own) + _gaps(np.int64(b_absent), a_shares[~common]) + _gaps(b_shares[only_b], a_absent)
    return forth, back, len(a) + int(only_b.sum())


def _price(a: pa.Array, a_shares: pa.Array, a_absent: pa.Array, b: pa.Array, b_shares: pa.Array, b_absent: pa.Array) -> pa.Array:
    def arrays(column):
        return (row.values.to_numpy() for row in column)
    rows = [price_pair(*pair) for pair in zip(arrays(a), arrays(a_shares), a_absent.to_pylist(), arrays(b), arrays(b_shares),
                                              b_absent.to_pylist(), strict=True)]
    return pa.StructArray.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)],
                                      names=["forth", "back", "either"])


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per source of a language: every other source by distance, and the terms it uses most above the language.

    Columns ``lang``, ``source``, ``part`` ('pair' or 'term'), ``item``,
    ``value`` and ``rank``.  With shares ``p`` of the source and ``q`` of the
    other source (or of the language), a term's value is ``(p-q)^2/q``, rounded
    down; a pair has the sum over all terms of the language.  Nulls in any
    column count as ''.  Sources without terms are compared as well, repeated
    rows count again, and an empty table gives no rows.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = staged(
        named.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    vocabulary = staged(
        counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= MIN_DOCUMENTS).select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")),
        "vocabulary")
    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    ranges = (langs.agg(F.max("terms")).first()[0] or 0) // RANGE_TERMS + 1
    held = staged(counts.drop("documents").join(vocabulary, ["lang", "term"]), "kept-terms")
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = staged(
        named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("absent", _share(F.lit(0), F.col("total") + F.col("terms"))), "sources")
    shares = held.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total") + F.col("terms")))

    by_range = (shares.groupBy("lang", "source", F.pmod(F.xxhash64("term"), F.lit(ranges)).alias("range"))
                .agg(F.sort_array(F.collect_list(F.struct("id", "p"))).alias("held")))
    none = F.array().cast("array<bigint>")
    every_range = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ranges - 1).cast("long"))).alias("range")
    arrays = staged(
        groups.select("lang", "source", "absent", "terms", every_range).join(by_range, ["lang", "source", "range"], "left")
        .select("lang", "source", "absent", "terms", "range", F.coalesce("held.id", none).alias("ids"),
                F.coalesce("held.p", none).alias("shares")), "source-ranges")
    a, b = arrays.alias("a"), arrays.alias("b")
    price = F.arrow_udf(_price, "forth long, back long, either long")
    pairs = (a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.range") == F.col("b.range"))
                    & (F.col("a.source") < F.col("b.source")))
             .select("a.lang", "a.terms", F.col("a.source").alias("a"), F.col("b.source").alias("b"),
                     F.col("a.absent").alias("a_absent"), F.col("b.absent").alias("b_absent"),
                     price("a.ids", "a.shares", "a.absent", "b.ids", "b.shares", "b.absent").alias("price"))
             .groupBy("lang", "a", "b", "terms", "a_absent", "b_absent")
             .agg(*(F.sum(f"price.{c}").alias(c) for c in ("forth", "back", "either"))))
    neither = F.col("terms") - F.col("either")
    both_ways = pairs.select("lang", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item"),
                 (F.col("forth") + neither * _gap(F.col("a_absent"), F.col("b_absent"))).alias("value")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item"),
                 (F.col("back") + neither * _gap(F.col("b_absent"), F.col("a_absent"))).alias("value")))).alias("way"))
    nearest_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    by_pair = both_ways.select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "way.value").withColumn(
        "rank", F.row_number().over(nearest_first))
    by_term = (shares.withColumn("q", _share(F.col("lang_n"), F.col("lang_total") + F.col("terms"))).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= TOP_TERMS))
    return by_pair.unionByName(by_term)
