"""Document quality from text evidence and from the site a document comes from.

A logistic model over style measures gives each document its own evidence.
Sites and their sections get a posterior share of good documents by grouped
aggregation: a section's share is drawn towards its site's, and a site's
towards the share of all documents, the more so the fewer documents it has.
How strongly is estimated from how much the shares differ beyond chance.  The
document's evidence and its section's share together decide.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.texts import staged, text_measure

#: Labelled documents used to fit the text model, chosen by a hash of their id; its few weights need no more.
MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.5
_SYMBOLS = np.frombuffer(b"#*$%&|<>{}[]=+~^_\\\\", np.uint8)
FEATURES = ("words", "symbols", "capitals", "exclamations", "digits", "repeated neighbours", "distinct words",
            "word length", "lines")


def style_measures(text: str | None) -> list[float]:
    """The values of ``FEATURES``, each of the order of one; all zero for a text without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, small = int(counts[65:91].sum()), int(counts[97:123].sum())
    return [math.log1p(n) / 10, float(counts[_SYMBOLS].sum()) / n, capitals / (capitals + small + 1),
            float(counts[ord("!")]) / n, float(counts[48:58].sum()) / len(data) * 10,
            sum(map(eq, words, words[1:])) / n, len(set(words)) / n, len(data) / n / 20, float(counts[10]) / n]


def fit_logistic(features: np.ndarray, good: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the last one constant) by Newton steps; zero when a class is missing."""
    if len(good) == 0 or good.min() == good.max():
        return np.zeros(features.shape[1] + 1 if features.ndim == 2 else len(FEATURES) + 1)
    x = np.column_stack([features, np.ones(len(features))])
    # both classes weigh the same, so the result is evidence and not a prior
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (good - p)) - ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-9))
    return w


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, prior: Column) -> DataFrame:
    """``groups`` (with ``n``, ``good``) and their posterior share, ``prior`` weighing as much as the data say it should."""
    groups = groups.withColumn("prior", prior)
    spread = F.col("prior") * (1 - F.col("prior"))
    total = groups.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") * spread).alias("spread"),
                       F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) / F.col("n")).alias("apart")).first()
    # expected: (groups + n / strength) times the mean spread
    mean_spread = (total["spread"] or 0.0) / (total["n"] or 1)
    beyond_chance = (total["apart"] or 0.0) - total["groups"] * mean_spread
    strength = total["n"] * mean_spread / beyond_chance if beyond_chance > 0 and mean_spread > 0 else 1e6
    strength = min(max(strength, 1.0), 1e6)
    return groups.withColumn("share", (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength))


def classify_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     levels: Sequence[str] = ("source", "lang"), max_training_rows: int = MAX_TRAINING_ROWS,
                     name: str = "judged") -> DataFrame:
    """``docs`` with a struct column ``name``: ``evidence``, ``site_share``, ``probability`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); repeated and null
    labels do no harm, and without labels of both kinds the text gives no
    evidence and all documents are kept.  ``levels`` names the site column and
    the section column; nulls form a site of their own.  A null text counts as
    empty.  An input column called ``name`` is replaced; others stay as they are.
    """
    site, section = levels
    measure = text_measure({"features": "array<double>"}, lambda: lambda texts: [(style_measures(t),) for t in texts])
    columns = [c for c in docs.columns if c != name]
    rows = staged(docs.select(F.struct(*columns).alias("doc"), measure(text)["features"].alias("features")), "style")
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("id"), "quality")
    training = (rows.select(F.col("doc")[doc_id].alias("id"), "features").join(known, "id")
                .orderBy(F.xxhash64("id"), "id", "quality").limit(max_training_rows).select("features", "quality").toPandas())
    weights = fit_logistic(np.array(training["features"].tolist(), float), training["quality"].to_numpy())
    if not weights.any():
        always = F.struct(F.lit(0.0).alias("evidence"), F.lit(None).cast("double").alias("site_share"),
                          F.lit(None).cast("double").alias("probability"), F.lit(True).alias("kept"))
        return rows.select("doc.*", always.alias(name))
    evidence = F.lit(float(weights[-1]))
    for i, weight in enumerate(weights[:-1]):
        evidence = evidence + F.col("features")[i] * float(weight)
    rows = rows.select("doc", F.greatest(F.lit(-30.0), F.least(F.lit(30.0), evidence)).alias("evidence"),
                       F.col("doc")[site].alias("site"), F.col("doc")[section].alias("section"))
    sections = staged(rows.groupBy("site", "section").agg(
        F.count(F.lit(1)).alias("n"), F.sum(1 / (1 + F.exp(-F.col("evidence")))).alias("good")), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = sites.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0]
    sites = staged(_shrunk(sites, F.lit(overall)).select(F.col("site").alias("of"), F.col("share").alias("site_share")), "sites")
    shares = staged(_shrunk(sections.join(sites, F.col("site").eqNullSafe(F.col("of"))), F.col("site_share"))
                    .select(F.col("site").alias("_site"), F.col("section").alias("_section"), "share"), "section-shares")
    probability = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("share")))))
    return (rows.join(shares, F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section")))
            .select("doc.*", F.struct("evidence", F.col("share").alias("site_share"), probability.alias("probability"),
                                      (probability >= THRESHOLD).alias("kept")).alias(name)))
