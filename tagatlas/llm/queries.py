"""The operators applied to a folder of tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm import (
    byte_pair_codec, exact_dedup, filter_audit, license_scan, line_dedup, masked_lm, near_dedup, packing, piece_codec,
    quality_classifier, quality_rules, source_divergence, token_counts,
)
from tagatlas.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents, with its copies, its similar lines and whether it is the first of its kind."""
    return line_dedup.repeated_lines(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, from its text and its site."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "source", "lang")
    judged = quality_classifier.classify_quality(docs, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "judged.*")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return piece_codec.round_trip(_documents(spark, tables_dir)).select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the quality rules."""
    return quality_rules.repetition_measures(_documents(spark, tables_dir)).select("doc_id", "measures.*")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(_documents(spark, tables_dir)).select("doc_id", "found.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the equal one that stays."""
    text = F.coalesce("text", F.lit(""))
    named = exact_dedup.name_texts(_documents(spark, tables_dir), "text", {
        "doc_id": F.col("doc_id"), "text_sha256": F.sha2(text.cast("binary"), 256)})
    return exact_dedup.mark_copies(named).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens under the unigram vocabulary."""
    return token_counts.count_tokens(_documents(spark, tables_dir)).select("doc_id", "n_tokens")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return packing.pack(packing.tokenized_pieces(_documents(spark, tables_dir))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of texts that share 85% of their three-word shingles, directly or through others."""
    near = near_dedup.near_duplicates(_documents(spark, tables_dir), shingle_words=3, min_similarity_percent=85)
    return near.select("doc_id", "near.n_shingles", "near.component_id",
                       F.col("doc_id").eqNullSafe(F.col("near.component_id")).alias("kept"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the words around it predict each word of every document."""
    return masked_lm.score_documents(_documents(spark, tables_dir))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, step by step in every order."""
    return filter_audit.audit_filters(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    encoded = byte_pair_codec.encode_texts(_documents(spark, tables_dir)).drop("text")
    return byte_pair_codec.decode_ids(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each source is from the others of its language, and its most typical terms."""
    return source_divergence.source_divergence(_documents(spark, tables_dir))
