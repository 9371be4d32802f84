"""List splitting with the classic "drop trailing empty pieces" rule.

Record files are cut the way ``String.split`` cuts them on the JVM: leading
and inner empty pieces are kept, trailing empty pieces are dropped, an empty
input gives one empty piece and an input made only of separators gives no
piece at all.  Spark's own ``split`` keeps trailing empty pieces, so the
trailing separators are stripped first.  Everything stays a built-in
expression, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMA = ","
TAB = "\t"
# White space as the record format defines it: space, tab, line feed,
# vertical tab, form feed and carriage return; no other Unicode space.
WHITESPACE = " \t\n\x0b\f\r"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: Column | str, separators: str, runs: bool = False) -> Column:
    """Cut ``c`` at every one of the ``separators`` (or run of them), dropping trailing empty pieces.

    A null input gives null (so ``explode`` yields no rows).
    """
    c = _as_col(c)
    stripped = F.rtrim(c, F.lit(separators))
    sep = f"[{separators}]+" if runs else separators
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when((stripped == "") & (c != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep, -1)))


def split_tags(c: Column | str) -> Column:
    """Comma-separated tag list to an array of verbatim tags."""
    return split_list(c, COMMA)


def split_words(c: Column | str) -> Column:
    """Text line to its white-space separated words."""
    return split_list(c, WHITESPACE, runs=True)


def split_fields(c: Column | str) -> Column:
    """Tab-separated record line to its fields."""
    return split_list(c, TAB)
