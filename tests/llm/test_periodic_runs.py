"""Periodic runs against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from campusflow.llm import periodic_runs as pr


def brute_force(words):
    """Every stretch with a period that no neighbour extends, unless it has a smaller one."""
    n, found = len(words), {}
    for period in range(1, n // pr.REPEATS + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(pr.REPEATS * period, pr.SHORTEST):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


words = st.lists(st.integers(0, 2), max_size=12)
passages = st.lists(st.tuples(words, st.integers(1, 9)), max_size=6).map(lambda parts: [w for p, times in parts for w in p * times])


@settings(max_examples=600, deadline=None)
@given(passages)
@example([0] * 6)
@example([0] * 5)
@example([0, 1] * 4 + [0])
@example([1, 0, 0, 0, 0, 0, 0, 1] * 5)
def test_runs_equal_brute_force(text):
    assert [tuple(r) for r in pr.find_runs(np.array(text, np.int64)).tolist()] == brute_force(text)
    if text:
        assert [tuple(r) for r in pr.runs_within(np.array(text, np.int64)).tolist()] == brute_force(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_common_prefixes(text):
    common = pr.CommonPrefixes(np.array(text))
    for a in range(len(text)):
        for b in range(a):
            expected = next((k for k in range(len(text) - a) if text[a + k] != text[b + k]), len(text) - a)
            assert common(np.array([a]), np.array([b]))[0] == expected


def test_report(spark):
    rng = random.Random(6)
    long = [f"w{rng.randrange(300)}" for _ in range(30_000)]
    long[500:20_500] = long[500:2_500] * 10
    rows = {
        1: "so  so so\tso so so\nend",
        2: "a b a b a b a b, " + "x " * 8 + "c d " * 8,
        3: None,
        4: " ",
        5: "é é é é é",
        6: " ".join(long),
    }
    frame = spark.createDataFrame([*rows.items(), (1, rows[1]), (None, None)], "doc_id long, text string")
    frame = frame.selectExpr("*", "'x' as runs", "'y' as collapsed")
    got = [r.asDict() for r in pr.run_report(pr.periodic_runs(frame)).collect()]
    assert len(got) == 8 and got.count(next(r for r in got if r["doc_id"] == 1)) == 2
    got = {r["doc_id"]: r for r in got}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def best(i):
        return tuple(got[i][c] for c in ("n_runs", "start", "length", "period", "exponent_milli"))

    assert best(1) == (1, 0, 6, 1, 6000) and got[1]["collapsed_sha256"] == digest("so end")
    assert best(2) == (2, 8, 8, 1, 8000) and got[2]["runs_sha256"] == digest("8,8,1\n16,16,2\n")
    assert got[2]["collapsed_sha256"] == digest("a b a b a b a b, x c d")
    for i in (3, 4, None):
        assert best(i) == (0, None, None, None, None) and got[i]["collapsed_sha256"] == got[i]["runs_sha256"] == digest("")
    assert best(5)[0] == 0 and got[5]["collapsed_sha256"] == digest(rows[5])
    assert best(6)[1:4] == (500, 20_000, 2_000) and got[6]["collapsed_sha256"] == digest(" ".join(long[:2_500] + long[20_500:]))
    assert pr.run_report(pr.periodic_runs(frame.filter("false"))).count() == 0
