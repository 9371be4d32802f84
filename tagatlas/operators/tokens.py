"""Generators: tag lists and text lines to one row per token occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.splitting import split_tags, split_words


def explode_tags(df: DataFrame, col: str = "user_tags", keep: Sequence[str] = (),
                 out: str = "tag", pos: str | None = None) -> DataFrame:
    """One row per tag occurrence, verbatim; ``pos`` (1-based) when named."""
    if pos:
        return (df.select(*keep, F.posexplode(split_tags(col)).alias("_p", out))
                  .withColumn(pos, (F.col("_p") + 1).cast("int")).drop("_p")
                  .select(*keep, pos, out))
    return df.select(*keep, F.explode(split_tags(col)).alias(out))


def tokenize_words(df: DataFrame, col: str = "line", keep: Sequence[str] = (),
                   out: str = "word", pos: str | None = None) -> DataFrame:
    """One row per white-space separated word, verbatim; ``pos`` (1-based) when named."""
    if pos:
        return (df.select(*keep, F.posexplode(split_words(col)).alias("_p", out))
                  .withColumn(pos, (F.col("_p") + 1).cast("int")).drop("_p")
                  .select(*keep, pos, out))
    return df.select(*keep, F.explode(split_words(col)).alias(out))
