"""Quality rules from repetition: how much of a text stands in repeated n-grams and lines.

Words are runs of anything but space, tab, LF, VT, FF and CR.  Word ids are
combined into rolling hashes of several n-gram lengths; a word is covered at a
length if some window holding it occurs again in the text.  A text is kept if
it has enough words, its three-word windows are mostly distinct, and the
characters covered by longer repeated windows and by repeated lines stay under
their limits.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from tagatlas.llm.texts import text_measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50
#: n-gram length in words -> largest share of the word characters in repeated n-grams.
MAX_COVERAGE = {5: 0.40, 10: 0.35}
MAX_DUPLICATE_LINE_CHARS = 0.40
_BASE = np.uint64(0x9E3779B97F4A7C15)

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean",
          "dup_line_chars": "long", **{f"dup_{n}gram_chars": "long" for n in MAX_COVERAGE}}


def _covered(hashes: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in an ``n``-word window whose hash occurs twice or more."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    repeated = order[np.append(same, False) | np.append(False, same)]
    edges = np.zeros(n_words + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure_text(text: str | None) -> tuple:
    """The measures of one text, in the order of ``FIELDS``; null counts as empty."""
    text = text or ""
    words = WORD.findall(text)
    n_words = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    word_chars = int(lengths.sum())
    seen: set[str] = set()
    n_dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += 1
            dup_line_chars += sum(map(len, WORD.findall(line)))
        elif WORD.search(line):
            seen.add(line)
    ids: dict[str, int] = {}
    values = np.fromiter([ids.setdefault(word, len(ids)) for word in words], np.uint64, n_words) + np.uint64(1)
    covered = {}
    rolling = values
    for n in range(2, max(MAX_COVERAGE) + 1):
        if n_words < n:
            break
        rolling = rolling[:-1] * _BASE + values[n - 1:]
        if n == 3 or n in MAX_COVERAGE:
            covered[n] = _covered(rolling, n, n_words)
    n_repeat_words = int(covered[3].sum()) if 3 in covered else 0
    chars = [int(lengths[covered[n]].sum()) if n in covered else 0 for n in MAX_COVERAGE]
    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_WORDS_PERCENT * n_words
    kept = (not base_failed and dup_line_chars <= MAX_DUPLICATE_LINE_CHARS * word_chars
            and all(c <= most * word_chars for c, most in zip(chars, MAX_COVERAGE.values(), strict=True)))
    return (n_words, word_chars, sum(map(text.count, SYMBOLS)), n_dup_lines, n_repeat_words,
            base_failed, kept, dup_line_chars, *chars)


def _start():
    return lambda texts: [measure_text(text) for text in texts]


def repetition_measures(docs: DataFrame, text: str = "text", name: str = "measures") -> DataFrame:
    """``docs`` with a struct column ``name`` holding the fields of ``FIELDS``.

    Every row keeps its place: nulls count as empty texts (which fail the word
    minimum), repeated rows get equal measures, an empty table stays empty.
    An input column called ``name`` is replaced; others are left alone.
    """
    return docs.withColumn(name, text_measure(FIELDS, _start)(text))
