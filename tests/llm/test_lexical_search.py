"""Ranked search against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from campusflow.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, n string, terms string, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    merged = {}
    for item, text in items:
        merged.setdefault(item, set()).update(terms(text))
    result = set()
    for item, its in merged.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            gain = [floor(1000 * log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in its if c[t]]
            if sum(gain) > 0:
                scores.append((-sum(gain), doc is None, doc))
        result |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)}
    return result


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    vocabulary = [*(f"w{i}" for i in range(60)), "É", "é", "x", "7", "İstanbul", "don't", "a_b", " ", "日本"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        gaps = [" ", ", ", "\n", "-", "  "]
        return "".join(w.upper() * (rng.random() < 0.1) or w + rng.choice(gaps) for w in rng.choices(vocabulary, weights, k=n))

    docs = [(i, text(rng.randrange(80))) for i in range(700)]
    docs += [(700 + i, docs[i][1]) for i in range(40)]  # ties
    docs += [(800, None), (801, ""), (802, " ?"), (803, text(20_000)), (5, docs[5][1]), (None, docs[9][1])]
    items = [(f"i{i}", text(rng.randrange(1, 30))) for i in range(25)]
    return docs, [*items, ("i3", "w1 w2"), ("none", None), (None, "w5"), ("unknown", "zzz"), ("one", "W7")]


@pytest.mark.parametrize("item_bytes", [ls.ITEM_BYTES, 500])
def test_search_equals_brute_force(spark, corpus, monkeypatch, item_bytes):
    docs, items = corpus
    monkeypatch.setattr(ls, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(ls, "SCORED", 64)
    frame = spark.createDataFrame([(*d, "a", "b", "c") for d in docs], SCHEMA).repartition(5)
    got = ls.search(frame, spark.createDataFrame(items, "item_id string, text string"), k=12).collect()
    expected = brute_force(docs, items, 12)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 200


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    items = spark.createDataFrame(corpus[1], "item_id string, text string")
    assert ls.search(docs.filter("false"), items).count() == 0 == ls.search(docs, items.filter("false")).count()
