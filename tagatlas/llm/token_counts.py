"""Counting the tokens of texts under a unigram vocabulary, without producing them.

An Aho-Corasick automaton lists every vocabulary piece in a word by its end;
dynamic programming keeps the best score and its piece count at each place.
Scores add up in single precision and ties go to the earliest start, as in the
tokenizer itself.  A character that no piece covers costs ten more than the
rarest piece and counts one token per UTF-8 byte where the vocabulary spells
unknown characters in bytes, else one.

Words are cut at spaces, which no piece crosses, and each is scored on its own.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from tagatlas.llm.piece_codec import SPACE, model_bytes
from tagatlas.llm.texts import text_measure
from tagatlas.llm.wordwise import WordMemo

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Whole numbers up to this size are exact in single precision.
_EXACT = float(1 << 24)
_UNREACHED = float("-inf")
#: Byte-pair models give pieces without a merge rank a score below this; they count as just rarer than all others.
UNRANKED = -1e8


class UnigramCounter:
    """Best-path piece counts under the pieces and scores of a model file."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self._has_bytes = any(map(sp.is_byte, range(size)))
        scores = {sp.id_to_piece(i): sp.get_score(i) for i in range(size)
                  if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        rarest = min(score for score in scores.values() if score > UNRANKED)
        scores = {piece: score if score > UNRANKED else rarest - 1.0 for piece, score in scores.items()}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = min(scores.values()) - 10.0

    def _matches(self, word: str):
        """(end, (length, score, tokens)) by end, then by start."""
        found = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return found
        unknown = [(end, (1, self._unknown, len(char.encode("utf-8", "replace")) if self._has_bytes else 1))
                   for end, char in enumerate(word) if char not in self._characters]
        return sorted([*found, *unknown], key=lambda match: (match[0], -match[1][0]))

    def count(self, word: str) -> int:
        """Tokens on the best path through ``word``."""
        best = [0.0] + [_UNREACHED] * len(word)
        tokens = [0] * (len(word) + 1)
        for end, (length, score, n) in self._matches(word):
            end += 1
            start = end - length
            score += best[start]
            if score < -_EXACT:
                score = float(np.float32(score))
            if score > best[end]:
                best[end] = score
                tokens[end] = tokens[start] + n
        return tokens[-1]

    def words(self, text: str | None) -> list[str]:
        return _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


def count_tokens(docs: DataFrame, text: str = "text", name: str = "n_tokens", model_path: str | None = None) -> DataFrame:
    """``docs`` with a column ``name``: tokens of the whole text; null and empty texts have none.

    An input column called ``name`` is replaced; rows are never dropped.
    """
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    def start():
        counter = UnigramCounter(model.value)
        memo = WordMemo(lambda words: list(map(counter.count, words)))
        return lambda texts: [(sum(counts),) for counts in memo.of_texts([counter.words(t) for t in texts])]

    return docs.withColumn(name, text_measure({"n": "long"}, start)(text)["n"])
