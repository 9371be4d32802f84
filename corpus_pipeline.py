"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with their columns; the last returns their pieces packed into
sequences.  Stages hand over through Parquet, so a stage that fails is run
again from its predecessor's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagatlas.llm import exact_dedup, near_dedup, packing, quality_classifier, quality_rules
from tagatlas.llm.texts import free_name, staged
from tagatlas.sources.tables import read_table


def passing_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    name = free_name(docs, "measures")
    return quality_rules.repetition_measures(docs, name=name).where(f"{name}.kept").select(*docs.columns)


def judged_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the table ``labels``, finds more likely bad than good."""
    name = free_name(docs, "judged")
    judged = quality_classifier.classify_quality(docs, read_table(spark, tables_dir, "labels"), name=name)
    return judged.where(f"{name}.kept").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into sequences."""
    return packing.pack(packing.tokenized_pieces(docs))


STAGES = [
    ("quality rules", passing_quality_rules),
    ("quality classifier", judged_good),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
