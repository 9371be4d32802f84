"""Column expressions shared by the operators."""

from tagatlas.functions.evaluation import spread, with_evaluated_once
from tagatlas.functions.parsing import (
    is_decimal_text, parse_decimal, parse_finite_decimal, parse_integer, strip_space,
)
from tagatlas.functions.splitting import (
    COMMA, TAB, WHITESPACE, split_fields, split_list, split_tags, split_words,
)

__all__ = [
    "COMMA", "TAB", "WHITESPACE", "split_list", "split_tags", "split_words",
    "split_fields", "strip_space", "parse_decimal", "parse_finite_decimal",
    "parse_integer", "is_decimal_text", "spread", "with_evaluated_once",
]
