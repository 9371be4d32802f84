"""What each of several filters removes from a corpus, in every order in which they could be applied.

A document matters only by the set of filters it fails, so a part of the
corpus shrinks to one count per such set.  From these come the removals of
every coalition of filters; the steps of any order are differences between
two coalitions.  A filter's fair share of all removals (its Shapley value) is
the solution of a least-squares problem over the coalitions, whose normal
equations are solved once, in fractions, for any counts.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.texts import staged

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SIGNS = "[#$%&*|]"
#: A: too few words, B: too few different ones, C: too many capitals, D: a sign of markup, E: a copy.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")


def shapley_shares(filters: int) -> list[list[Fraction]]:
    """For each filter, the factor of every coalition's removals in its Shapley value.

    Values ``x`` are sought whose sums over each coalition come closest to its
    removals, in squares weighted by the Shapley kernel, while they add up to
    the removals of all filters.  Coalitions are bit masks.
    """
    everyone = (1 << filters) - 1
    size = filters + 1  # the last unknown is the multiplier of the constraint
    left = [[Fraction(0)] * size for _ in range(size)]
    right = [[Fraction(0)] * (everyone + 1) for _ in range(size)]
    for coalition in range(1, everyone):
        members = [i for i in range(filters) if coalition >> i & 1]
        others = filters - len(members)
        weight = Fraction(filters - 1, math.comb(filters, others) * len(members) * others)
        for i in members:
            right[i][coalition] += weight
            for j in members:
                left[i][j] += weight
    for i in range(filters):
        left[i][-1] = left[-1][i] = Fraction(1)
    right[-1][everyone] = Fraction(1)

    rows = [a + b for a, b in zip(left, right, strict=True)]
    for i in range(size):
        rows[i] = [value / rows[i][i] for value in rows[i]]
        for j in range(size):
            if j != i:
                rows[j] = [a - rows[j][i] * b for a, b in zip(rows[j], rows[i], strict=True)]
    return [row[size:] for row in rows[:filters]]


def failed_by_text(text: Column) -> Column:
    """The filters that a text fails on its own, as a bit mask (all but the one for copies)."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    counts = F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))

    def mask(counts: Column) -> Column:
        fails = (counts["words"] < MIN_WORDS, 100 * counts["distinct"] < MIN_DISTINCT_PERCENT * counts["words"],
                 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > MAX_CAPITALS_PERCENT * F.length(text),
                 text.rlike(SIGNS))
        return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    return F.transform(F.array(counts), mask)[0]


def _judged(docs: DataFrame, labels: DataFrame, text: str, doc_id: str, part: str) -> DataFrame:
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.unhex(F.sha2(whole.cast("binary"), 256)).alias("digest"), failed_by_text(whole).alias("failed"))
    return texts.join(known, "id", "left").select(
        "id", "part", "digest", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


def count_failures(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   part: str = "lang") -> DataFrame:
    """``part``, ``failed`` (a bit mask) and how many documents, good ones and toxic ones fail exactly these filters.

    All texts count as copies at first; then the one with the smallest id of
    each is taken back.  So no group of copies is ever gathered.
    """
    judged = staged(_judged(docs, labels, text, doc_id, part), "judged-texts")
    first = judged.groupBy("digest").agg(F.min(F.struct("id", "part", "failed", "good", "toxic")).alias("first")).select("first.*")

    def entries(rows: DataFrame, copy: int, sign: int) -> DataFrame:
        return rows.select("part", F.col("failed").bitwiseOR(F.lit(copy)).alias("failed"), F.lit(sign).alias("n"),
                           (sign * F.col("good")).alias("good"), (sign * F.col("toxic")).alias("toxic"))
    ledger = entries(judged, _COPY, 1).unionByName(entries(first, _COPY, -1)).unionByName(entries(first, 0, 1))
    return ledger.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  part: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``kept`` documents are left after the step, ``removed`` ones go in it,
    ``redundant`` ones fail its filter but went before, ``unique_fails`` fail
    no other filter.  ``good_lost`` and ``toxic_lost`` count removed documents
    with those labels.  ``shapley`` is what the filter removes in all orders
    together.  A null text is empty, a null part is ''.  Where an id repeats
    with the same text, one row counts as the first and the others as copies;
    a null id comes before all others.  An empty table gives no rows.
    """
    counts = count_failures(docs, labels, text, doc_id, part)
    n, orders = len(FILTERS), ["".join(order) for order in itertools.permutations(FILTERS)]

    def removed_by(coalition: Column) -> Column:
        """What a coalition removes: all documents that fail any of its filters."""
        start = F.struct(*(F.lit(0).cast("long").alias(c) for c in ("n", "good", "toxic")))
        return F.aggregate("cells", start, lambda total, cell: F.when(
            cell["failed"].bitwiseAND(coalition) != 0,
            F.struct(*((total[c] + cell[c]).alias(c) for c in ("n", "good", "toxic")))).otherwise(total))

    parts = (counts.groupBy("part").agg(F.sum("n").alias("total"), F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
             .withColumn("removals", F.transform(F.sequence(F.lit(0), F.lit(2**n - 1)), removed_by)))
    shares = [[int(share * len(orders)) for share in row] for row in shapley_shares(n)]
    values = [sum((share * F.col("removals")[s]["n"] for s, share in enumerate(row) if share), F.lit(0)) for row in shares]
    steps = (parts.select("part", "total", "removals", F.array(*values).alias("values"), F.explode(F.lit(orders)).alias("filter_order"))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))))

    def applied(steps: Column) -> Column:
        """The coalition of the order's first filters."""
        return sum((F.when(F.instr("filter_order", name) <= steps, 1 << i).otherwise(0) for i, name in enumerate(FILTERS)), F.lit(0))

    def removals(coalition: Column, what: str = "n") -> Column:
        return F.col("removals")[coalition][what]
    now, before = F.col("now"), F.col("before")
    alone = now - before
    removed = removals(now) - removals(before)
    return (steps.withColumn("now", applied(F.col("step"))).withColumn("before", applied(F.col("step") - 1)).select(
        "part", "filter_order", "step", (F.col("total") - removals(now)).alias("kept"), removed.alias("removed"),
        (removals(alone) - removed).alias("redundant"),
        (removals(F.lit(2**n - 1)) - removals(F.lit(2**n - 1) - alone)).alias("unique_fails"),
        (removals(now, "good") - removals(before, "good")).alias("good_lost"),
        (removals(now, "toxic") - removals(before, "toxic")).alias("toxic_lost"),
        F.col("values")[F.log2(alone).cast("int")].alias("shapley")))
