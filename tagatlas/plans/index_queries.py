"""What each text file is about, and a saved index from words to files.

Words are cut as in the word counts: at runs of white space, verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.splitting import split_words
from tagatlas.operators.ranking import top_k_per_group
from tagatlas.operators.tokens import tokenize_words
from tagatlas.plans.reference_sql import split_words_sql
from tagatlas.session import fresh_path
from tagatlas.sources.tables import read_table

DEFAULT_KEYWORDS = 10
INDEX_SCHEMA = "word string, file_name string, cnt bigint, lines bigint, first_line bigint"


def keywords(lines: DataFrame, k: int = DEFAULT_KEYWORDS) -> DataFrame:
    """The ``k`` words of each file with the highest count times log of (files / files holding the word).

    Words found in every file score 0 and are left out.
    """
    n_files = lines.select("file_name").distinct().count()
    counts = tokenize_words(lines, "line", keep=["file_name"]).groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("cnt"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < n_files)
    score = F.round(F.col("cnt") * F.log(F.lit(n_files) / F.col("files")), 9)
    scored = counts.join(spread, "word").withColumn("score", score).where("score > 0")
    return top_k_per_group(scored, k, "file_name", "score", "word").select("file_name", "word", "cnt", "files", "score", "rnk")


def file_keywords(spark: SparkSession, tables_dir: str, k: int = DEFAULT_KEYWORDS) -> DataFrame:
    """The words that best tell each text file from the others."""
    return keywords(read_table(spark, tables_dir, "text_lines"), k)


FILE_KEYWORDS_SQL = f"""
WITH words AS (SELECT file_name, unnest({split_words_sql('line')}) AS word FROM text_lines),
counts AS (SELECT file_name, word, count(*) AS cnt FROM words GROUP BY file_name, word),
scored AS (
  SELECT *, round(cnt * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files), 9) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM counts))
SELECT file_name, word, cnt, files, score, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rnk FROM scored WHERE score > 0)
WHERE rnk <= {DEFAULT_KEYWORDS}
"""

# ---------------------------------------------------------------- saved word index

def word_places(lines: DataFrame) -> DataFrame:
    """Per word and file: occurrences, lines holding the word and the first of them.

    Each line's words are sorted, which puts equal words side by side, so that
    lines are counted without a further grouping by line.
    """
    in_order = lines.select("file_name", "line_id", F.array_sort(split_words("line")).alias("words"))
    marked = F.transform("words", lambda word, i: F.struct(
        word.alias("word"), F.when((i > 0) & (F.get("words", i - 1) == word), 0).otherwise(1).alias("new")))
    return (in_order.select("file_name", "line_id", F.inline(marked))
            .groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("cnt"), F.sum("new").alias("lines"),
                                              F.min("line_id").alias("first_line")))


def save_word_index(lines: DataFrame, path: str) -> None:
    """Save the index of ``lines`` at ``path``, in the order of words; fails if ``path`` exists.

    Each file holds a range of words in order, so a filter on one word skips
    all other files and most of its own by their Parquet statistics.
    """
    (word_places(lines).repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name")
     .write.mode("errorifexists").parquet(path))


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold ``word``, from the index saved at ``path``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path).where(F.col("word") == word)


def word_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Index all text lines at ``path`` and return the saved index."""
    path = path or fresh_path(spark, "word-index")
    save_word_index(read_table(spark, tables_dir, "text_lines"), path)
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


WORD_INDEX_SQL = f"""
WITH words AS (
  SELECT n, file_name, line_id, unnest({split_words_sql('line')}) AS word
  FROM (SELECT *, row_number() OVER () AS n FROM text_lines))
SELECT word, file_name, count(*) AS cnt, count(DISTINCT n) AS lines, min(line_id) AS first_line
FROM words GROUP BY word, file_name
"""
