"""Strict number parsing for text fields of raw records.

Numbers in record files are accepted only in plain decimal spelling, after
surrounding white space is dropped.  Anything else reads as null instead of
failing the job, so that callers can set such rows aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagatlas.functions.splitting import WHITESPACE, _as_col

# Optionally signed digits.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
# Optionally signed decimal with optional exponent, or NaN, or signed Infinity.
DECIMAL_PATTERN = ("^(?:[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                   "|NaN|[+-]?Infinity)\\z")


def strip_space(c: Column | str) -> Column:
    """Drop leading and trailing white space (carriage returns included)."""
    return F.btrim(_as_col(c), F.lit(WHITESPACE))


def is_decimal_text(c: Column | str) -> Column:
    """True when the stripped text is a decimal number, NaN or Infinity."""
    return strip_space(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Decimal text to double; NaN and Infinity allowed; otherwise null."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_finite_decimal(c: Column | str) -> Column:
    """Decimal text to a finite double; NaN, Infinity and junk give null."""
    v = parse_decimal(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Optionally signed digits to an integer; overflow and junk give null."""
    s = strip_space(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(type_name))
