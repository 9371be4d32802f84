"""Per-document operators against plain versions and the tokenizers' own libraries; all texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagatlas.llm import license_scan, masked_lm, packing, piece_codec, quality_classifier, quality_rules, token_counts

RANDOM = random.Random(11)
ALPHABET = "aabbe the ing   \n\té中文字的\x00▁🙂ß-=./0123"
TEXTS = [None, "", " ", "a" * 3000, "=" * 777, " " * 500 + "x", "<|endoftext|> x", "ab" * 400,
         *("".join(RANDOM.choice(ALPHABET) for _ in range(RANDOM.choice([3, 20, 200]))) for _ in range(300))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, n_words string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def _model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_pieces_equal_the_librarys_and_decode_back(docs, empty):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=_model())
    coded = piece_codec.decode_ids(piece_codec.encode_texts(docs)).collect()
    assert len(coded) == len(TEXTS) + 1
    for row in coded:
        expected = library.encode(row["text"] or "") + [library.eos_id()]
        assert row["ids"] == expected
        assert row["decoded"] == library.decode(expected)
    assert piece_codec.decode_ids(piece_codec.encode_texts(empty)).count() == 0
    at_once = {(row["doc_id"], *row["coded"]["ids"]): row["coded"]["text"] for row in piece_codec.round_trip(docs).collect()}
    assert at_once == {(row["doc_id"], *row["ids"]): row["decoded"] for row in coded}


def test_token_counts_equal_the_librarys_unigram_mode(docs):
    import sentencepiece
    pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")

    model = pb2.ModelProto()
    model.ParseFromString(_model())
    model.trainer_spec.model_type = 1
    rarest = min(p.score for p in model.pieces if p.type == 1 and p.score > token_counts.UNRANKED)
    for piece in model.pieces:
        if piece.score <= token_counts.UNRANKED:
            piece.score = rarest - 1
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for row in token_counts.count_tokens(docs).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or ""))


def test_repetition_measures_equal_a_plain_count(docs, empty):
    for row in quality_rules.repetition_measures(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (row["measures"]["n_words"], row["measures"]["n_repeat_words"]) == (len(words), len(covered))
        assert row["n_words"] == "clash"
    assert quality_rules.repetition_measures(empty).count() == 0


def test_license_phrases_and_notices(spark, empty):
    texts = ["Under the MIT License. MIT-license!", "the apache 2 license", None, "", "GNU General Public License",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files", "All rights reserved"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = [tuple(r["found"])[1:6] for r in found.orderBy("doc_id").collect()]
    assert rows == [(2, 2, 4, "mit", "mit"), (0, None, None, "", ""), (0, None, None, "", ""), (0, None, None, "", ""),
                    (1, 1, 1, "gpl", "gpl"), (0, None, None, "", "mit"), (0, None, None, "", "proprietary")]
    assert license_scan.scan_licenses(empty).count() == 0


def test_license_notices_with_other_words_than_the_template(spark):
    texts = ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
             "hereby granted, provided that",  # one word less
             "x Redistribution and use in source and binary forms, with or without changes, are permitted provided that "
             "all of the following conditions are met",  # no text has the word 'modification'
             "with or without fee is hereby granted", "the following conditions: redistribution and use in source and "
             "binary forms " + "x " * 20 + "with or without modifications are permitted provided that are met"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = [(r["found"]["labels"], r["found"]["score"]) for r in found.orderBy("doc_id").collect()]
    assert rows == [("isc", 19 / 20), ("bsd", 20 / 21), ("", 0), ("", 0)]


def test_packing_keeps_every_token_without_gaps(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    distinct = docs.dropDuplicates(["doc_id"])
    packed = packing.pack(packing.tokenized_pieces(distinct, sequence_tokens=64), 64).collect()
    by_doc = {}
    for row in packed:
        by_doc.setdefault(row["doc_id"], []).append(row)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert sum(p["length"] for p in pieces) == len(ids)
        for p in pieces:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes())
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.02 * sum(ends.values()) / 64 + 1
    assert packing.pack(packing.tokenized_pieces(empty)).count() == 0


def test_classifier_on_held_out_documents_and_without_labels(spark, empty):
    words = [hashlib.md5(str(i).encode()).hexdigest()[:6] for i in range(400)]
    rows = []
    for i in range(400):
        good = i % 4 != 0
        text = " ".join(RANDOM.choice(words) + ("" if good else RANDOM.choice(["***", "###"])) for _ in range(80))
        rows.append((i, text, None if i % 7 == 0 else f"s{i % 5}", "en", int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    labels = table.where("doc_id < 200").select("doc_id", "quality")
    judged = quality_classifier.classify_quality(table.drop("quality"), labels).collect()
    right = sum(r["judged"]["kept"] == (r["doc_id"] % 4 != 0) for r in judged if r["doc_id"] >= 200)
    assert len(judged) == 400
    assert right >= 195
    unlabelled = quality_classifier.classify_quality(table.drop("quality"), labels.limit(0))
    assert unlabelled.where("judged.kept").count() == 400
    assert quality_classifier.classify_quality(empty, labels).count() == 0


def test_language_model_prefers_text_in_order(spark, empty):
    sentence = "the cat sat on the mat and the dog lay by the door while rain fell on the old roof".split()
    mixed = RANDOM.sample(sentence, len(sentence))
    rows = [(i, " ".join(sentence * 400)) for i in range(60)] + [(100, " ".join(mixed * 40)), (101, None), (102, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = {r["doc_id"]: r for r in masked_lm.score_documents(docs).collect()}
    assert scores[0]["mean_log_likelihood"] > scores[100]["mean_log_likelihood"] + 0.5
    assert scores[101]["log_likelihood"] == scores[102]["log_likelihood"] == 0
    assert masked_lm.score_documents(empty).count() == 0


def test_language_model_equals_a_plain_loop(spark):
    frequent = " ".join(f"w{i}" for i in range(masked_lm.FREQUENT_WORDS))
    rows = [(i, frequent) for i in range(30)] + [(100, "w1 w2 Walking w3 w4"), (101, "w1 w2 zzxking w3 w4"),
                                                 (102, "walking " * 700), (103, "é"), (104, None), (100, "w1 w2 Walking w3 w4")]
    numbers = masked_lm.number_words(spark.createDataFrame(rows, "doc_id long, text string"))
    model = masked_lm.fit(numbers)
    scores = [(r["doc_id"], r["n_words"], r["log_likelihood"]) for r in masked_lm.score_words(numbers, model).collect()]
    texts = {i: (text or "").lower().split() for i, text in rows}
    known = {word: int(masked_lm.word_numbers([word.encode()])[0][0]) for words in texts.values() for word in words}
    counts = Counter(known[word] for _, text in rows for word in (text or "").lower().split())
    classes = Counter()
    for number, n in counts.items():
        classes[model.classes[number]] += n
    network = masked_lm.WindowNetwork(model.weights)

    def plain(words):
        found = [known[word] for word in words]
        around = [0, 0, *(model.classes[number] for number in found), 0, 0]
        total = 0.0
        for at, number in enumerate(found, 2):
            hidden = np.tanh(network.h_bias + sum(network.near[i][around[at + k]] for i, k in enumerate(masked_lm.OFFSETS)))
            odds = np.exp((hidden @ network.out + network.bias).astype(float))
            total += np.log(odds[around[at]] / odds.sum() * counts[number] / classes[model.classes[number]])
        return total

    assert len(scores) == len(rows)
    for doc_id, n_words, total in scores:
        assert n_words == len(texts[doc_id])
        assert total == pytest.approx(plain(texts[doc_id]), rel=1e-4, abs=1e-4)
