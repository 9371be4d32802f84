"""Which country do a record's tags suggest?  Multinomial naive Bayes.

Training counts tag occurrences per (country, tag) with Spark aggregates;
the model is those counts turned into log weights.  Scoring stays sparse:
a country's score is a per-country base term that depends only on how many
tags the record has, plus a positive weight for each of the record's tags
seen in that country.  The best country is therefore either one with a seen
tag (found by joining the record's tags with the model) or the country with
the best base term (taken from a per-country array of bounded size).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.sources.tables import staged


def tag_tokens(df: DataFrame, tags: str = "user_tags", keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty verbatim tags of each record, one row per occurrence."""
    return (df.select(*keep, F.explode(F.split(F.col(tags), ",", -1)).alias("tag"))
              .where(F.col("tag") != ""))


class TagCountryModel:
    """Naive Bayes weights learned from records with a known country."""

    def __init__(self, weights: DataFrame, classes: list, alpha: float):
        self.weights = weights      # tag, country, w = log(n_ct + alpha) - log(alpha)
        self.classes = classes      # rows of (country, country_id, a, b)
        self.alpha = alpha

    @classmethod
    def fit(cls, labelled: DataFrame, tags: str = "user_tags", alpha: float = 1.0) -> "TagCountryModel":
        """Learn from rows with ``country``, ``country_id`` and a tag list."""
        tokens = tag_tokens(labelled, tags, ("country",))
        pair = tokens.groupBy("country", "tag").agg(F.count(F.lit(1)).alias("n"))
        pair = staged(pair, "tag-counts")
        vocab = pair.select("tag").distinct().count()
        docs = labelled.groupBy("country", "country_id").agg(F.count(F.lit(1)).alias("docs"))
        toks = pair.groupBy("country").agg(F.sum("n").alias("tokens"))
        stats = docs.join(toks, "country", "left").fillna(0, subset=["tokens"]).collect()
        total_docs = sum(r["docs"] for r in stats)
        classes = [(r["country"], r["country_id"], math.log(r["docs"] / total_docs),
                    math.log(alpha) - math.log(r["tokens"] + alpha * max(vocab, 1)))
                   for r in stats]
        weights = pair.select("tag", "country",
                              (F.log(F.col("n") + F.lit(alpha)) - F.lit(math.log(alpha))).alias("w"))
        return cls(weights, classes, alpha)

    def predict(self, records: DataFrame, key: str, tags: str = "user_tags") -> DataFrame:
        """Best country per record: ``key``, country, country_id, log_score.

        Each distinct tag list is scored once, however many records share it.
        A model without countries predicts nothing.
        """
        if not self.classes:
            return records.select(key, F.lit(None).cast("string").alias("country"), F.lit(None).cast("int").alias("country_id"),
                                  F.lit(None).cast("double").alias("log_score")).limit(0)
        # long lists of tags are known by two hashes, so that only those are joined
        hashed = records.select(key, F.col(tags).alias("_list"), F.xxhash64(tags).alias("_h1"), F.xxhash64(F.lit(1), tags).alias("_h2"))
        scored = self._best(hashed.select("_h1", "_h2", "_list").distinct())
        return hashed.select(key, "_h1", "_h2").join(scored, ["_h1", "_h2"]).select(key, "country", "country_id", "log_score")

    def _best(self, lists: DataFrame) -> DataFrame:
        """Best country of each tag list.

        The weights of a tag travel as one short array and become a row per
        country only where a list's tags are together already.
        """
        length = F.size(F.filter(F.split("_list", ",", -1), lambda tag: tag != ""))
        # numbered and saved once, so every branch below sees the same ids
        rec = staged(lists.select(F.monotonically_increasing_id().alias("_rid"), "_h1", "_h2", "_list",
                                  F.when(F.col("_list").isNull(), 0).otherwise(length).alias("_len")), "tag-lists")
        ordered = sorted(self.classes, key=lambda c: -c[1])  # of equal scores the lowest country_id wins
        table = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(no).alias("no"))
                          for no, (_, _, a, b) in enumerate(ordered)])
        base = F.array_max(F.transform(table, lambda p: F.struct((p["a"] + F.col("_len") * p["b"]).alias("score"), p["no"].alias("no"))))
        params = F.broadcast(self.weights.sparkSession.createDataFrame(
            [(no, *one) for no, one in enumerate(ordered)], "no int, country string, country_id int, a double, b double"))
        by_tag = (self.weights.join(params.select("no", "country"), "country")
                  .groupBy("tag").agg(F.collect_list(F.struct("no", "w")).alias("_weights")))
        seen = (tag_tokens(rec, "_list", ("_rid", "_len")).join(by_tag, "tag").select("_rid", "_len", "_weights").repartition("_rid")
                .select("_rid", "_len", F.inline("_weights"))
                .groupBy("_rid", "_len", "no").agg(F.sum("w").alias("_s"))
                .join(params.select("no", "a", "b"), "no")
                .select("_rid", F.struct((F.col("a") + F.col("_len") * F.col("b") + F.col("_s")).alias("score"), "no").alias("_s")))
        best_seen = seen.groupBy("_rid").agg(F.max("_s").alias("_s"))
        both = rec.select("_rid", "_h1", "_h2", base.alias("_b")).join(best_seen, "_rid", "left")
        best = F.when(F.col("_s").isNotNull() & (F.col("_s.score") > F.col("_b.score")), F.col("_s")).otherwise(F.col("_b"))
        return (both.select("_h1", "_h2", best["no"].alias("no"), best["score"].alias("log_score"))
                .join(params.select("no", "country", "country_id"), "no"))
