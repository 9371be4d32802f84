"""Word queries over plain text lines.

Words are the pieces of a line cut at every run of white space (space, tab,
line feed, vertical tab, form feed, carriage return) with trailing empty
pieces dropped, so an empty line counts one empty word and a line of only
white space counts none.  Words stay verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.functions.evaluation import spread
from tagatlas.operators.counting import word_count as count_words
from tagatlas.operators.ranking import with_group_position
from tagatlas.operators.tokens import tokenize_words as tokenize
from tagatlas.plans.reference_sql import split_words_sql
from tagatlas.session import fresh_path
from tagatlas.sources.tables import read_table
from tagatlas.sources.text_files import read_lines, read_shards, write_kv_text, write_sharded

DEFAULT_TOP_WORDS = 20
WORD_SHARDS = 3
LINE_BREAK = "\\r\\n|\\r|\\n"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all text lines."""
    return count_words(_lines(spark, tables_dir), "line")


WORDS_CTE = f"words AS (SELECT unnest({split_words_sql('line')}) AS word FROM text_lines)"
WORD_COUNT_SQL = f"WITH {WORDS_CTE} SELECT word, count(*) AS cnt FROM words GROUP BY word"


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence: line_id, 1-based position, word."""
    return tokenize(_lines(spark, tables_dir), "line", keep=["line_id"], pos="pos")


TOKENIZE_WORDS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, {split_words_sql('line')} AS w FROM text_lines)
"""


def top_k_overall(counts: DataFrame, k: int, item: str = "word", by: str = "cnt",
                  rank: str = "rnk") -> DataFrame:
    """The ``k`` rows with the largest ``by`` overall, ties by ``item`` bytes.

    Each task keeps its own top ``k`` before the final merge, so no task sees
    more than ``k`` rows per input partition.
    """
    if k <= 0:
        return counts.withColumn(rank, F.lit(None).cast("int")).limit(0)
    order = [F.col(by).desc(), F.col(item).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_words(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words over all lines."""
    return top_k_overall(count_words(_lines(spark, tables_dir), "line"), k).select("word", "cnt", "rnk")


TOP_WORDS_SQL = f"""
WITH {WORDS_CTE}, totals AS (SELECT word, count(*) AS cnt FROM words GROUP BY word)
SELECT word, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (ORDER BY cnt DESC, word) AS rnk FROM totals)
WHERE rnk <= {DEFAULT_TOP_WORDS}
"""


def document_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Cut each text into lines at LF, CR or CRLF; a final break starts no line.

    Null and empty texts give no lines.
    """
    body = F.regexp_replace(F.col(text), f"(?:{LINE_BREAK})\\z", "")
    return (docs.where(F.col(text).isNotNull() & (F.col(text) != ""))
                .select(F.explode(F.split(body, LINE_BREAK, -1)).alias("line")))


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the documents table, each document cut into lines first."""
    return count_words(document_lines(spread(read_table(spark, tables_dir, "documents").select("text"))), "line")


DOCUMENT_WORD_COUNT_SQL = f"""
WITH doc_lines AS (
  SELECT unnest(string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) AS line
  FROM documents WHERE text IS NOT NULL AND text <> ''),
words AS (SELECT unnest({split_words_sql('line')}) AS word FROM doc_lines)
SELECT word, count(*) AS cnt FROM words GROUP BY word
"""


# ---------------------------------------------------------------- word-count jobs

def write_word_counts(lines: DataFrame, output_path: str, col: str = "line") -> DataFrame:
    """Count words of ``lines`` and write ``word<TAB>cnt`` lines.

    Fails without writing when ``output_path`` exists.  Returns the counts.
    """
    counts = count_words(lines, col)
    write_kv_text(counts, output_path, "word", ["cnt"], mode="errorifexists")
    return counts


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Whole job: text files in, one ``word<TAB>cnt`` line per distinct word out."""
    write_word_counts(read_lines(spark, input_path), output_path)
    return read_word_counts(spark, output_path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``word<TAB>cnt`` lines back into (word, cnt)."""
    lines = read_lines(spark, path, line_sep="\n")
    m = "(?s)^(.*)\\t(-?[0-9]+)\\z"
    return lines.select(F.regexp_extract("line", m, 1).alias("word"),
                        F.regexp_extract("line", m, 2).cast("bigint").alias("cnt"))


def word_count_report(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Word counts of the ``text_lines`` table written as a text report, then read back."""
    output_path = output_path or fresh_path(spark, "word-counts")
    write_word_counts(_lines(spark, tables_dir), output_path)
    return read_word_counts(spark, output_path)


def write_sharded_word_counts(lines: DataFrame, output_path: str, shards: int = WORD_SHARDS,
                              col: str = "line") -> None:
    """Word counts as at most ``shards`` files, each word in one file, each file by word."""
    write_sharded(count_words(lines, col), output_path, "word", ["cnt"], shards,
                  mode="errorifexists")


def read_sharded_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a sharded word report as (shard, pos, word, cnt)."""
    m = "(?s)^(.*)\\t(-?[0-9]+)\\z"
    rows = read_shards(spark, path).select(
        "shard", F.regexp_extract("line", m, 1).alias("word"),
        F.regexp_extract("line", m, 2).cast("bigint").alias("cnt"))
    return with_group_position(rows, "shard", ["word"], "pos").select("shard", "pos", "word", "cnt")


def word_count_sharded_report(spark: SparkSession, tables_dir: str,
                              output_path: str | None = None) -> DataFrame:
    """Sharded word counts of ``text_lines`` written, then read back line by line."""
    output_path = output_path or fresh_path(spark, "word-shards")
    write_sharded_word_counts(_lines(spark, tables_dir), output_path)
    return read_sharded_word_counts(spark, output_path)
