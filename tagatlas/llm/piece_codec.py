"""Encoding and decoding with a byte-pair SentencePiece model, in numpy.

A text is cut into words at its spaces, and no piece crosses such a cut.  All
new words of a slice are encoded together: their characters form one flat
symbol array, every word finds the pair of neighbours with the best rank, the
leftmost such pairs are merged at once, and the array is compacted, until no
pair of neighbours forms a piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.texts import text_measure
from tagatlas.llm.wordwise import WordMemo

SPACE = "▁"  # stands for a space in pieces
_NONE = np.iinfo(np.int32).max
#: Words with more symbols than this merge all over at once instead of pair by pair.
_LONG = 64
#: Words whose ids a task remembers.
_MEMO_WORDS = 100_000


class PieceModel:
    """Merge tables of a model file whose texts are taken as they are, with a leading space added."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.end_id = sp.eos_id()
        names = [sp.id_to_piece(i) for i in range(size)]
        plain = [not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i)) for i in range(size)]
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.output = np.array([name.encode() if keep else b"" for name, keep in zip(names, plain, strict=True)], object)
        for value, i in enumerate(self.byte_ids):
            self.output[i] = bytes([value])
        self.unknown_id = sp.unk_id()
        self.output[self.unknown_id] = " ⁇ ".encode()

        ids = {name: i for i, name in enumerate(names) if plain[i]}
        # characters that occur only inside longer pieces get numbers past the vocabulary
        for char in sorted({c for name in ids for c in name} - ids.keys()):
            ids[char] = len(names)
            names.append(char)
        self.names = names
        self.size = size
        self.longest = max(map(len, ids))
        self.longest_spaces = max((len(name) for name in ids if set(name) == {SPACE}), default=1)
        scores = np.array([sp.get_score(i) if i < size else -np.inf for i in range(len(names))])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pairs, self.eager = {}, np.zeros(len(names), bool)
        for name, whole in ids.items():
            for cut in range(1, len(name)):
                left, right = ids.get(name[:cut]), ids.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left * len(names) + right] = whole
                    for part in (left, right):  # once made, it may have to grow before its equals are made
                        self.eager[part] |= self.rank[whole] <= self.rank[part]
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.char_ids = np.full(0x110000, -1, np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.char_ids[ord(name)] = i
        self.cut = re.compile(f"{SPACE}{{{self.longest_spaces}}}(?={SPACE})|{SPACE}*[^{SPACE}]+|{SPACE}+")

    def words(self, text: str | None) -> list[str]:
        """The parts of a text that are encoded on their own."""
        return self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the pieces that neighbours form, -1 where they form none."""
        keys = left.astype(np.int64) * len(self.names) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ids[at], -1)

    def _window_least(self, values: np.ndarray) -> np.ndarray:
        """The least value within two piece lengths on either side; merges farther apart never meet."""
        reach = 2 * self.longest
        padded = np.concatenate([np.full(reach, _NONE, values.dtype), values, np.full(reach, _NONE, values.dtype)])
        width, span = 1, 2 * reach + 1
        while 2 * width <= span:
            padded = np.minimum(padded[:-width], padded[width:])
            width *= 2
        rest = span - width
        return np.minimum(padded[:len(padded) - rest], padded[rest:]) if rest else padded

    def _merge(self, symbols: np.ndarray, word: np.ndarray, whole_words: bool) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no neighbours form a piece; returns symbols and their words.

        A pair is due when its rank is the least of its word (or, in long
        words, of its surroundings).
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        joined = np.append(np.where(word[:-1] == word[1:], self._joined(symbols[:-1], symbols[1:]), -1), -1)
        while len(symbols):
            rank = np.where(joined >= 0, self.rank[joined], _NONE)
            if whole_words:
                starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                lengths = np.diff(np.append(starts, len(word)))

                def least(values, starts=starts, lengths=lengths):
                    return np.repeat(np.minimum.reduceat(values, starts), lengths)
            else:
                least = self._window_least
            best = least(rank)
            due = (rank == best) & (rank < _NONE)
            if not due.any():
                break
            # of a run of overlapping equal pairs (aaaa) every second one is due, once its first one is
            place = np.arange(len(due), dtype=np.int32)
            new_run = np.append(True, joined[1:] != joined[:-1])
            run_start = np.maximum.accumulate(np.where(new_run, place, 0))
            due &= due[run_start] & ((place - run_start) % 2 == 0)
            eager = due & self.eager[joined]
            if eager.any():
                due &= ~eager | ((place == least(np.where(eager, place, _NONE).astype(np.int32))) & new_run)
            at = np.flatnonzero(due)
            symbols[at] = joined[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            if whole_words:
                finished = best == _NONE
                out = keep & finished
                if out.any():
                    done.append((symbols[out], word[out]))
                    keep &= ~finished
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, word, joined, changed = symbols[keep], word[keep], joined[keep], changed[keep]
            # only the pairs around a merged symbol are new
            new = np.flatnonzero(changed | np.append(changed[1:], False))
            new = new[new < len(symbols) - 1]
            joined[new] = np.where(word[new] == word[new + 1], self._joined(symbols[new], symbols[new + 1]), -1)
            if len(joined):
                joined[-1] = -1
        done.append((symbols, word))
        symbols, word = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers."""
        result: list[bytes] = [b""] * len(words)
        for whole_words in (True, False):
            chosen = [i for i, w in enumerate(words) if (len(w) <= _LONG) == whole_words]
            if not chosen:
                continue
            lengths = np.array([len(words[i]) for i in chosen])
            codes = np.frombuffer("".join(words[i] for i in chosen).encode("utf-32-le", "surrogatepass"), np.uint32)
            symbols = self.char_ids[codes]
            symbols = np.where(symbols < 0, -1 - codes.astype(np.int32), symbols)
            symbols, word = self._merge(symbols, np.repeat(np.arange(len(chosen)), lengths), whole_words)
            bounds = np.searchsorted(word, np.arange(len(chosen) + 1)).tolist()
            odd = set(word[(symbols < 0) | (symbols >= self.size)].tolist())
            data = symbols.astype(np.int32).tobytes()
            for k, i in enumerate(chosen):
                low, high = bounds[k], bounds[k + 1]
                result[i] = self._with_bytes(symbols[low:high]) if k in odd else data[4 * low:4 * high]
        return result

    def _with_bytes(self, symbols: np.ndarray) -> bytes:
        """Ids where characters outside the vocabulary are spelled in UTF-8 bytes."""
        ids: list[int] = []
        for s in symbols.tolist():
            if 0 <= s < self.size:
                ids.append(s)
            else:
                char = self.names[s] if s >= 0 else chr(-1 - s)
                ids += [self.byte_ids[b] for b in char.encode("utf-8", "replace")]
        return np.array(ids, np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(self.output[ids].tolist()).decode("utf-8", "replace").replace(SPACE, " ")
        return text.removeprefix(" ")


def model_bytes(path: str | None) -> bytes:
    """A model file's content; without a path, the 32k-piece model in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _encoder(codec: PieceModel) -> Callable[[list[str | None]], list[np.ndarray]]:
    memo = WordMemo(codec.encode_words, _MEMO_WORDS)
    end = np.array([codec.end_id], np.int32).tobytes()
    return lambda texts: [np.frombuffer(b"".join([*parts, end]), np.int32)
                          for parts in memo.of_texts([codec.words(t) for t in texts])]


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "ids", model_path: str | None = None) -> DataFrame:
    """``docs`` with an array column ``ids``: the text's piece ids, then the end id.

    Null and empty texts give the end id alone; texts of any length are encoded
    whole, and an empty table gives an empty one.  An input column of the same
    name as ``ids`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    def start():
        encode = _encoder(PieceModel(model.value))
        return lambda texts: [(ids,) for ids in encode(texts)]
    return docs.withColumn(ids, text_measure({"ids": "array<int>"}, start)(text)["ids"])


def decode_ids(docs: DataFrame, ids: str = "ids", text: str = "decoded", model_path: str | None = None) -> DataFrame:
    """``docs`` with the text that each array of piece ids stands for; control ids give no text, null stays null."""
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    def start():
        codec = PieceModel(model.value)
        return lambda rows: [(codec.decode(ids) if ids is not None else None,) for ids in rows]
    return docs.withColumn(text, text_measure({"text": "string"}, start)(F.col(ids))["text"])


def round_trip(docs: DataFrame, text: str = "text", name: str = "coded", model_path: str | None = None) -> DataFrame:
    """``docs`` with a struct column of the text's ``ids`` and the ``text`` that these decode to.

    The same as encoding and then decoding, but a task needs one model only,
    and ids don't travel back to be decoded.
    """
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    def start():
        codec = PieceModel(model.value)
        encode = _encoder(codec)
        return lambda texts: [(ids, codec.decode(ids)) for ids in encode(texts)]
    return docs.withColumn(name, text_measure({"ids": "array<int>", "text": "string"}, start)(text))
