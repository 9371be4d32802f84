"""Byte-pair ids through the word table against the tokenizers library; all texts are made up."""

import os
import random
import unicodedata

import pytest

from tagatlas.llm import byte_pair_codec

RANDOM = random.Random(3)
ALPHABET = "aabbe the ing It's'll 12   \n\t\r\x0b\x1c\x85\xa0 　é中文字的\x00🙂ß-=./0123́﻿"
TEXTS = [None, "", " ", "\n", "a" * 30000, "=" * 777, " " * 500 + "x", "<|endoftext|> x", "a <|endoftext|><|endoftext|>\n b",
         "<|endoftext|", "it's they'LL 'tis", *("".join(RANDOM.choice(ALPHABET) for _ in range(RANDOM.choice([3, 20, 200])))
                                              for _ in range(300))]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", "clash", "clash")],
                                 "doc_id long, text string, ids string, words string")


def test_ids_and_texts_equal_the_librarys(docs, library, monkeypatch):
    monkeypatch.setattr(byte_pair_codec, "TABLE_TEXTS", 7)
    rows = byte_pair_codec.decode_ids(byte_pair_codec.encode_texts(docs)).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)
        assert row["words"] == "clash"


def test_every_character_is_split_like_in_the_library(spark, library):
    chars = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000 and unicodedata.category(chr(i)) != "Cn"]
    texts = ["".join(f"a{c}1{c} {c}" for c in chars[i:i + 500]) for i in range(0, len(chars), 500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_pair_codec.encode_texts(docs).collect():
        assert row["ids"] == library.encode(row["text"], add_special_tokens=False).ids


def test_ids_that_are_no_text(spark, library):
    rows = [(1, [10**6, -1, 64]), (2, None), (3, []), (4, [library.token_to_id("Ã")]), (5, [50256])]
    decoded = byte_pair_codec.decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>")).orderBy("doc_id").collect()
    assert [row["decoded"] for row in decoded] == [library.decode([64]), None, "", "�", "<|endoftext|>"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pair_codec.decode_ids(byte_pair_codec.encode_texts(empty)).count() == 0
