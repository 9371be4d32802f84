"""Scoring documents with a masked language model: how well both sides predict each word.

A small network looks at the words before and after a hidden one and gives
every class of words a probability.  A word's probability is that of its class
times its share of the class.  A document's score is the sum of the
log-probabilities of its words, each hidden in turn.

Words are known by a number made of their hash and their ending, so no list of
words is needed and texts are split only once.  The most used numbers are
classes of their own; all others are classed by ending.  Numbers are counted
over all documents.  Training hides every word of every document once: each
task trains on its own documents, and the weights are averaged over all tasks,
by their number of words, after each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.texts import staged, text_measure

FREQUENT_WORDS = 79
ENDINGS = 48
#: One class outside any text, the frequent words, the endings of other words.
CLASSES = 1 + FREQUENT_WORDS + ENDINGS
#: Numbers for words of one ending.  Words that share a number are counted together.
HASHES = 1 << 15
OFFSETS = (-2, -1, 1, 2)
HIDDEN = 16
#: Each document is trained on in one of the rounds.
ROUNDS = 2
_STEP = 512
_GAP = max(OFFSETS)
#: An odd number, so that it has an inverse among 64-bit integers.
_BASE = 0x100000001B3


class WindowNetwork:
    """``softmax(tanh(sum of one vector per neighbour) W)``, with its weights in one flat array."""

    def __init__(self, flat: np.ndarray | None = None):
        shapes = {"near": (len(OFFSETS), CLASSES, HIDDEN), "h_bias": (HIDDEN,), "out": (HIDDEN, CLASSES), "bias": (CLASSES,)}
        sizes = [int(np.prod(shape)) for shape in shapes.values()]
        if flat is None:
            flat = np.random.default_rng(5).normal(0, 0.1, sum(sizes))
        self.flat = np.array(flat, np.float32)
        parts = np.split(self.flat, np.cumsum(sizes)[:-1])
        self.near, self.h_bias, self.out, self.bias = (p.reshape(s) for p, s in zip(parts, shapes.values(), strict=True))
        self._speed = np.full(len(self.flat), 1e-6, np.float32)

    def _forward(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and class scores of all places in ``window`` but the first and last two."""
        n = len(window) - 2 * _GAP
        hidden = self.h_bias + sum(table.take(window[_GAP + k:_GAP + k + n], 0)
                                   for table, k in zip(self.near, OFFSETS, strict=True))
        np.tanh(hidden, out=hidden)
        scores = hidden @ self.out
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return hidden, scores

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Of the class at every place but the first and last two."""
        found = np.empty(max(len(classes) - 2 * _GAP, 0), np.float32)
        for i in range(0, len(found), _STEP):
            window = classes[i:i + _STEP + 2 * _GAP]
            _, scores = self._forward(window)
            true = scores[np.arange(len(scores)), window[_GAP:-_GAP]]
            found[i:i + _STEP] = true - np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))
        return found

    def train(self, classes: np.ndarray, rate: float = 0.05) -> None:
        """One pass over all places that hold a word, in steps scaled by each weight's past slopes."""
        for i in range(0, len(classes) - 2 * _GAP, _STEP):
            window = classes[i:i + _STEP + 2 * _GAP]
            hidden, wrong = self._forward(window)
            n = len(wrong)
            is_class = np.zeros((len(window), CLASSES), np.float32)
            is_class[np.arange(len(window)), window] = 1
            np.exp(wrong, out=wrong)
            wrong /= (wrong @ np.ones(CLASSES, np.float32))[:, None]
            wrong -= is_class[_GAP:_GAP + n]
            wrong *= (window[_GAP:_GAP + n] > 0)[:, None] / np.float32(n)
            back = (wrong @ self.out.T) * (1 - hidden * hidden)
            slope = np.concatenate([*((is_class[_GAP + k:_GAP + k + n].T @ back).ravel() for k in OFFSETS),
                                    back.sum(axis=0), (hidden.T @ wrong).ravel(), wrong.sum(axis=0)])
            self._speed += slope * slope
            self.flat -= rate * slope / np.sqrt(self._speed)


@dataclass
class WordModel:
    """A trained network, with each word number's class and the log of its share of that class."""

    weights: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


def _scattered(values: np.ndarray, below: int) -> np.ndarray:
    """Numbers under ``below`` that depend on all bits of 64-bit ``values``."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (values >> np.uint64(33)).astype(np.int64) % below


def word_numbers(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, a number below ``HASHES * ENDINGS`` for each word; its remainder by ``ENDINGS`` tells the ending.

    A word's hash is a polynomial of its bytes, taken from one sum over all texts.
    """
    flat = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    blank = (flat == 32) | ((flat >= 9) & (flat <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    firsts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    if not len(starts):
        return [np.zeros(0, np.int32) for _ in texts]
    powers = np.cumprod(np.full(len(flat), _BASE, np.uint64))
    sums = np.add.reduceat(np.where(blank, np.uint64(0), powers * flat), starts)
    hashes = sums * np.cumprod(np.full(len(flat), pow(_BASE, -1, 1 << 64), np.uint64))[starts]
    last = flat[ends - 1].astype(np.uint64)
    for back in (2, 3):
        last = last * np.uint64(256) + np.where(ends - back >= starts, flat[ends - back], 0).astype(np.uint64)
    numbers = (_scattered(hashes, HASHES) * ENDINGS + _scattered(last, ENDINGS)).astype(np.int32)
    return np.split(numbers, np.searchsorted(starts, firsts[1:-1]))


def _numbered() -> Callable[[list[str | None]], list[tuple[bytes]]]:
    return lambda texts: [(numbers.tobytes(),) for numbers in word_numbers(
        [(text or "").encode("utf-8", "replace").lower() for text in texts])]


def _partial_sums(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(sums.astype(float))], names=["i", "total"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(HASHES * ENDINGS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            np.add.at(counts, np.frombuffer(text.as_buffer(), np.int32), 1)
    used = np.flatnonzero(counts)
    yield _partial_sums(used, counts[used])


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """Totals by place, of which there are no more than ``size``, whatever the number of documents."""
    found = parts.groupBy("i").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(size)
    sums[found["i"].to_numpy()] = found["total"].to_numpy()
    return sums


def _word_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    classes = (1 + FREQUENT_WORDS + np.arange(len(counts)) % ENDINGS).astype(np.int32)
    frequent = np.argsort(-counts, kind="stable")[:FREQUENT_WORDS]
    classes[frequent] = 1 + np.arange(len(frequent))
    of_class = np.bincount(classes, counts, CLASSES)
    return classes, np.log(np.maximum(counts, 1) / np.maximum(of_class[classes], 1))


def _joined(texts: list[np.ndarray], classes: np.ndarray) -> np.ndarray:
    """The classes of all texts' words in one array, with gaps before, between and after the texts."""
    gap = np.zeros(_GAP, np.int32)
    return np.concatenate([gap, *(part for numbers in texts for part in (classes[numbers], gap))])


def _trained(weights: np.ndarray, classes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = WindowNetwork(weights), 0
        for batch in batches:
            texts = [np.frombuffer(text.as_buffer(), np.int32) for text in batch.column(0)]
            network.train(_joined(texts, classes))
            seen += sum(map(len, texts))
        yield _partial_sums(np.arange(len(weights) + 1), np.append(network.flat.astype(float) * seen, seen))
    return run


def fit(numbers: DataFrame, rounds: int = ROUNDS) -> WordModel:
    """A model of a table with a binary column ``numbers`` and a whole number ``row``.

    What each task learns is summed by Spark; the driver sees one value per
    word number, and one per weight and round.
    """
    counts = _summed(numbers.select("numbers").mapInArrow(_counted, "i int, total double"), HASHES * ENDINGS)
    classes, log_shares = _word_classes(counts)
    weights = WindowNetwork().flat
    for turn in range(rounds):
        part = numbers.where(F.col("row") % rounds == turn).select("numbers")
        sums = _summed(part.mapInArrow(_trained(weights, classes), "i int, total double"), len(weights) + 1)
        if sums[-1]:
            weights = (sums[:-1] / sums[-1]).astype(np.float32)
    return WordModel(weights, classes, log_shares)


def _scored(model: WordModel):
    def start():
        network = WindowNetwork(model.weights)

        def score(rows: list[bytes]) -> list[tuple[int, float]]:
            texts = [np.frombuffer(row, np.int32) for row in rows]
            found = network.log_probabilities(_joined(texts, model.classes))
            result, at = [], 0
            for numbers in texts:
                total = found[at:at + len(numbers)].sum(dtype=float) + model.log_shares[numbers].sum()
                result.append((len(numbers), float(total)))
                at += len(numbers) + _GAP
            return result
        return score
    return start


def number_words(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``row``, ``doc_id`` and the ``numbers`` of the text's words as 32-bit integers, saved for several passes."""
    numbered = text_measure({"numbers": "binary"}, _numbered, 1_000_000)
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                              numbered(text)["numbers"].alias("numbers")), "word-numbers")


def score_words(numbers: DataFrame, model: WordModel) -> DataFrame:
    """``doc_id`` and the scores of documents whose words :func:`number_words` has numbered."""
    score = text_measure({"n": "long", "total": "double"}, _scored(model), 1_000_000)
    return numbers.select("doc_id", score(F.col("numbers")).alias("s")).select(
        "doc_id", F.col("s.n").alias("n_words"), F.col("s.total").alias("log_likelihood"),
        F.when(F.col("s.n") > 0, F.col("s.total") / F.col("s.n")).alias("mean_log_likelihood"))


def score_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", rounds: int = ROUNDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` per document.

    The model is trained on the same documents.  Texts without words, and
    nulls, have a sum of 0 and no mean.  Repeated rows are scored alike, up to
    rounding.  Texts of any length are scored whole; an empty table gives an
    empty one, and other columns are ignored.
    """
    numbers = number_words(docs, text, doc_id)
    return score_words(numbers, fit(numbers, rounds))
