"""Byte-level BPE ids of whole texts through a table of distinct words, and back through the table of pieces.

Spark splits each text into the words that the tokenizer encodes on their own.
The words of some thousand texts at a time form a table in which every
distinct word is encoded once; its ids are then put wherever the word stood.
The table stays in the task that holds the texts.  One table for the whole
corpus would have to be sent out and back for every word that a task meets,
and as most distinct words are rare, that is several times the text itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts whose words form one table.
TABLE_TEXTS = 2048
_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: Contractions, then letters, digits or other signs with the space before them, then white space.
WORD = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
        rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content; without a path, the 50k-piece byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def special_tokens(tokenizer: str) -> list[str]:
    """Strings that stand for one id wherever they occur in a text."""
    return [token["content"] for token in json.loads(tokenizer)["added_tokens"]]


def split_words(text: Column, special: Sequence[str]) -> Column:
    """A text's words in order; together they are the whole text."""
    if not special:
        return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    either = "|".join(re.sub(r"([^\w\s])", r"\\\1", token) for token in special)
    return F.flatten(F.transform(F.split(text, f"(?={either})|(?<={either})"),
                                 lambda part: F.regexp_extract_all(part, F.lit(rf"\A(?:{either})\z|{WORD}"), F.lit(0))))


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "ids", tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with an array column ``ids`` of the text's token ids.

    Ids are those of the tokenizer without ids added at the ends, cut off or
    filled up.  Null and empty texts have none, texts of any length are encoded
    whole, repeated rows stay repeated, and an empty table gives an empty one.
    An input column of the same name as ``ids`` is replaced.
    """
    tokenizer = tokenizer_json(tokenizer_path)
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(model.value)
        encoder.no_truncation()
        encoder.no_padding()

        def encoded(texts: pa.Array) -> pa.Array:
            words = texts.flatten().dictionary_encode()
            table = pa.array([encoder.encode(word.as_py(), add_special_tokens=False).ids for word in words.dictionary],
                             pa.list_(pa.int32()))
            found = table.take(words.indices)
            return pa.ListArray.from_arrays(found.offsets.take(pc.subtract(texts.offsets, texts.offsets[0])), found.values)
        for batch in batches:
            yield pa.concat_arrays([encoded(batch[i:i + TABLE_TEXTS]) for i in range(0, max(len(batch), 1), TABLE_TEXTS)])

    words = split_words(F.coalesce(F.col(text).cast("string"), F.lit("")), special_tokens(tokenizer))
    return docs.withColumn(ids, F.arrow_udf(run, "array<int>")(words))


def piece_bytes(tokenizer: str) -> list[bytes]:
    """The bytes that each id stands for, by id.

    In the vocabulary printable bytes are written as the character of that
    number, the others as the characters from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(tokenizer)
    pieces = content["model"]["vocab"] | {token["content"]: token["id"] for token in content["added_tokens"]}
    table = [b""] * (max(pieces.values()) + 1)
    for piece, i in pieces.items():
        table[i] = bytes(map(value.__getitem__, piece)) if value.keys() >= set(piece) else piece.encode()
    return table


def decode_ids(docs: DataFrame, ids: str = "ids", text: str = "decoded", tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with the text that each array of ids stands for, special tokens included.

    Ids outside the vocabulary give nothing, bytes that are no UTF-8 the
    replacement character, and a null array null.  An input column called
    ``text`` is replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(piece_bytes(tokenizer_json(tokenizer_path)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array([*pieces.value, b""], pa.binary())
        for batch in batches:
            tokens = batch.values.to_numpy(zero_copy_only=False)
            known = np.where((tokens >= 0) & (tokens < len(table) - 1), tokens, len(table) - 1)
            joined = table.take(pa.array(known))
            bounds = np.frombuffer(joined.buffers()[1], np.int32)[batch.offsets.to_numpy()]
            texts = pa.StringArray.from_buffers(len(batch), pa.py_buffer(bounds), joined.buffers()[2])
            try:
                texts.validate(full=True)
            except pa.ArrowInvalid:
                texts = pa.array([raw.decode("utf-8", "replace") for raw in texts.view(pa.binary()).to_pylist()], pa.string())
            yield pc.if_else(batch.is_valid(), texts, None)

    return docs.withColumn(text, F.arrow_udf(run, "string")(F.col(ids)))
