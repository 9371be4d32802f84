"""Reports on filters and sources against brute force over small tables; all texts are made up."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np

from tagatlas.llm import filter_audit, source_divergence

RANDOM = random.Random(8)


def _texts(n):
    texts = [None, "", "A", "a\n\na", "ü é", "Ab1ab-AB"]
    for _ in range(n - len(texts)):
        words = [f"w{RANDOM.randrange(RANDOM.choice([40, 4000]))}" for _ in range(RANDOM.choice([5, 199, 200, 260]))]
        if RANDOM.random() < 0.3:
            words = [w.upper() if RANDOM.random() < 0.2 else w for w in words]
        if RANDOM.random() < 0.3:
            words.append(RANDOM.choice("#$%&*|+"))
        texts.append(RANDOM.choice([" ", "\t", "\x0b "]).join(words))
    return texts + RANDOM.choices(texts, k=n // 3)


def _failures(rows):
    """The filters that each row fails, one text at a time."""
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {name for name, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text) is not None, first[text] < i), strict=True) if fails}


def test_every_order_of_filters_equals_applying_them(spark):
    rows = [(i, text, RANDOM.choice(["x", "", None])) for i, text in enumerate(_texts(150))]
    labels = [(i, RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1])) for i in range(0, 220, 3)]
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    audit = filter_audit.audit_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                       spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit.collect()}
    failures = list(_failures(rows))
    expected, total = {}, Counter()
    for part in ("x", ""):
        docs = [(row[0], fails) for row, fails in zip(rows, failures, strict=True) if (row[2] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                total[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in fails for _, fails in docs) - len(gone),
                    sum(fails == {name} for _, fails in docs), len(good & set(gone)), len(toxic & set(gone)))
    assert found == {key: (*values, total[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def test_copies_with_repeated_or_missing_ids_have_one_first(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "b", "x"), (2, "b", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row["kept"], row["removed"]) == (2, 2)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_divergence_equals_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "RANGE_TERMS", 20)
    monkeypatch.setattr(source_divergence, "TOP_TERMS", 7)
    vocabulary = ["".join(RANDOM.choices("abçd", k=RANDOM.choice([1, 2, 3]))) for _ in range(150)]
    rows = []
    for _ in range(240):
        lang, source = RANDOM.choice(["x", "x", "", None]), RANDOM.choice(["s1", "s2", "s2", "S3", "", None])
        start = len(source or "") * 20
        rows.append((lang, source, RANDOM.choice([" ", "1", "\n", "_"]).join(
            RANDOM.choice([str.upper, str.lower])(w) if w.isascii() else w for w in RANDOM.choices(vocabulary[start:start + 90], k=RANDOM.choice([0, 3, 30])))))
    rows += [("x", "silent", None), ("x", "silent too", "12 ."), ("y", "alone", "a b"), ("y", "other", "b a"), *[("z", "one", "q")] * 4]
    docs = spark.createDataFrame([(i, *row, "clash") for i, row in enumerate(rows)], "doc_id long, lang string, source string, text string, n string")

    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(found)
        counts[lang, None].update(found)
        documents[lang].update(set(found))
    expected = []
    for (lang, source) in [key for key in counts if key[1] is not None]:
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(group, lang=lang, kept=kept):
            total = sum(counts[lang, group][t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[lang, group][t] + 1) // total for t in kept}
        p, q = shares(source), shares(None)
        pairs = []
        for other in {s for g, s in counts if g == lang and s not in (None, source)}:
            r = shares(other)
            pairs.append((-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), other.encode(), "pair"))
        typical = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode(), "term") for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for ranked in (sorted(pairs), sorted(typical)[:7]):
            expected += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item, part) in enumerate(ranked, 1)]
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == sorted(expected)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_terms_of_a_text_do_not_depend_on_its_length(monkeypatch):
    text = "Ab é " * 50 + "x" * 100 + " End"
    whole = next(source_divergence.terms(text))
    monkeypatch.setattr(source_divergence, "_CHUNK", 16)
    assert [t for part in source_divergence.terms(text) for t in part] == whole


def test_shares_of_removals_add_up():
    shares = np.array(filter_audit.shapley_shares(3), dtype=object)
    assert [sum(column) for column in shares.T] == [0] * 7 + [1]
    # a filter that removes alone what all three remove together gets it all
    removals = [1 if s & 2 else 0 for s in range(8)]
    assert [sum(a * b for a, b in zip(row, removals, strict=True)) for row in shares] == [0, 1, 0]
