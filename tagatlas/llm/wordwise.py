"""Computing something once per distinct word of a task, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Sequence


class WordMemo:
    """Results of ``compute(words)`` by word.

    Texts repeat their words, so most lookups need no work.  When the memo has
    grown past ``limit`` words it starts afresh; results never depend on it.
    A long word counts as one for every 64 characters.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence], limit: int = 300_000):
        self._compute = compute
        self._limit = limit
        self._known: dict = {}
        self._size = 0

    def of_texts(self, texts: list[list[str]]) -> list[list]:
        """For each text, given as a list of words, the list of its words' results."""
        words = set().union(*texts)
        if self._size > self._limit:
            self._known, self._size = {}, 0
        new = list(words.difference(self._known))
        self._size += len(new) + sum(map(len, new)) // 64
        self._known.update(zip(new, self._compute(new), strict=True))
        return [list(map(self._known.__getitem__, text)) for text in texts]
