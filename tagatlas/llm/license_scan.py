"""Finding licence notices with a positional index of rare licence words.

The index holds each template's words with their positions.  Rarity is
measured over all the documents scanned.  A phrase is looked up at its rarest
word, around which all its other words must stand.

A longer notice may lack some words.  It is looked up at the rarest of its
words that the document holds, one more than may be missing, so that one of
them is always in place.  Hits that agree on where the notice starts, give or
take a few words, are one candidate; there a share of the notice's words must
stand in order, and its key phrase must be whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.texts import text_measure


class Template(NamedTuple):
    """A notice to look for: its label, its words, and the phrase that must be there whole."""

    label: str
    text: str
    key_phrase: str


#: Phrases that give a label wherever they stand.
PHRASES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)
#: Usual wording of notices; most of the words must stand in order.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files", "permission is hereby granted free of charge"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
             "fee is hereby granted", "with or without fee is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except "
             "in compliance with the license", "apache license version 2 0"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "mozilla public license"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("cc", "licensed under cc by", "licensed under cc by"),
    Template("cc", "creative commons attribution", "creative commons attribution"),
    Template("proprietary", "all rights reserved", "all rights reserved"),
)
MIN_SHARE = 0.8
#: Words by which a notice may be longer or shorter than its template up to any place.
SLACK = 3

# every byte that is not part of a word becomes a space; A-Z become a-z, bytes of non-ASCII letters stay
_WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
                    for b in range(256))

FIELDS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
          "base_labels": "string", "labels": "string", "score": "double"}


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and any non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _find(words: list[bytes], phrase: list[bytes], low: int, high: int) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(max(low, 0), high - len(phrase) + 1))


def word_rarity(docs: DataFrame, vocabulary: Sequence[bytes], text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency of each licence word, over all documents.

    At most one row per licence word reaches the driver.
    """
    known = frozenset(vocabulary)

    def start():
        return lambda texts: [(sorted(w.decode() for w in known.intersection(words_of(t))),) for t in texts]

    found = text_measure({"words": "array<string>"}, start)(text)
    rows = (docs.select(found.alias("found")).select(F.explode("found.words").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect())
    counts = {row["word"].encode(): row["n"] for row in rows}
    return {word: -math.log1p(counts.get(word, 0)) for word in known}


def _places(words: list[bytes], word: bytes) -> list[int]:
    places, at = [], -1
    for _ in range(words.count(word)):
        at = words.index(word, at + 1)
        places.append(at)
    return places


class _Notice:
    """A notice's words, rarest first, with what is needed to find them in a document."""

    def __init__(self, template: Template, rarity: dict[bytes, float], min_share: float):
        own = words_of(template.text)
        self.label, self.n, self.key = template.label, len(own), words_of(template.key_phrase)
        self.needed = math.ceil(min_share * len(own) - 1e-9)
        self.places = {word: _places(own, word) for word in sorted(set(own), key=lambda w: (-rarity[w], w))}
        self.bits = {word: sum(1 << place for place in places) for word, places in self.places.items()}

    def _in_order(self, words: list[bytes]) -> int:
        """Length of the longest common subsequence with ``words``; its steps are the zero bits of ``state``."""
        full = state = (1 << self.n) - 1
        for word in words:
            same = state & self.bits.get(word, 0)
            state = (state + same | state - same) & full
        return self.n - state.bit_count()

    def share(self, words: list[bytes], present: set[bytes]) -> float:
        """The best share of the notice's words at one place of a document, 0 if it is not there."""
        held = [word for word in self.places if word in present]
        if sum(len(self.places[word]) for word in held) < self.needed or not present.issuperset(self.key):
            return 0.0
        starts = sorted({at - place for word in held[:self.n - self.needed + 1]
                         for at in _places(words, word) for place in self.places[word]})
        best, first = 0, None
        for start in starts:
            if first is not None and start <= first + SLACK:
                continue
            first = start
            low, high = max(first - SLACK, 0), min(first + self.n + 2 * SLACK, len(words))
            if _find(words, self.key, low, high):
                best = max(best, self._in_order(words[low:high]))
        return best / self.n if best >= self.needed else 0.0


def _scanner(rarity: dict[bytes, float], phrases: Sequence[Template], notices: Sequence[Template],
             min_share: float):
    """A function measuring texts with an index from rare words to templates and positions."""
    anchors: dict[bytes, list] = {}
    for template in phrases:
        own = words_of(template.text)
        place = max(range(len(own)), key=lambda i: (rarity[own[i]], -i))
        anchors.setdefault(own[place], []).append((template.label, own, place))
    longer = [_Notice(template, rarity, min_share) for template in notices]

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        present = set(words)
        starts, base, labels, score = [], set(), set(), 0.0
        for anchor in anchors.keys() & present:
            for at in _places(words, anchor):
                for label, own, place in anchors[anchor]:
                    if at >= place and words[at - place:at - place + len(own)] == own:
                        starts.append(at - place)
                        base.add(label)
                        score = 1.0
        for notice in longer:
            share = notice.share(words, present)
            if share:
                labels.add(notice.label)
                score = max(score, share)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | labels)), score)

    return lambda texts: [scan(text) for text in texts]


def scan_licenses(docs: DataFrame, text: str = "text", phrases: Sequence[Template] = PHRASES,
                  notices: Sequence[Template] = NOTICES, min_share: float = MIN_SHARE,
                  name: str = "found") -> DataFrame:
    """``docs`` with a struct column ``name`` holding the fields of ``FIELDS``.

    ``n_base`` counts the places of the phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word position where one starts
    (null without any), ``score`` is the best share of a template's words that
    stand in order.  A null text counts as empty: no words, no labels.  Rows
    are never dropped or joined; an input column called ``name`` is replaced.
    """
    templates = [*phrases, *notices]
    rarity = word_rarity(docs, [w for t in templates for w in words_of(t.text)], text)
    return docs.withColumn(name, text_measure(FIELDS, lambda: _scanner(rarity, phrases, notices, min_share))(text))
