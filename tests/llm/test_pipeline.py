"""The whole pipeline over a small table; all texts are made up."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline

RANDOM = random.Random(2)
WORDS = [f"w{i}" for i in range(900)]


def test_each_stage_keeps_what_the_next_one_needs(spark, scratch):
    plain = [" ".join(RANDOM.choices(WORDS, k=120)) for _ in range(30)]
    near = plain[0].split()
    near[60] = "changed"
    texts = [*plain, plain[1], plain[1], " ".join(near), "too short", None, "", "again and again " * 60]
    docs = spark.createDataFrame([(i, text, "s", "en", "judged", "near", "row") for i, text in enumerate(texts)],
                                 "doc_id long, text string, source string, lang string, judged string, near string, row_number string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))

    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns
    kept = {row["doc_id"]: row for row in left.collect()}
    assert set(kept) - {0, 1, 31, 32} == set(range(2, 30))
    assert len({0, 32} & set(kept)) == 1 and len({1, 30, 31} & set(kept)) == 1
    assert {(row["judged"], row["near"], row["row_number"]) for row in kept.values()} == {("judged", "near", "row")}

    packed = corpus_pipeline.run(spark, scratch)
    assert {row["doc_id"] for row in packed.select("doc_id").distinct().collect()} == set(kept)
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024
