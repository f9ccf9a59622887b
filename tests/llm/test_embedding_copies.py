"""Near-duplicate embeddings against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from campusflow.llm import embedding_copies as ec

SCHEMA = "vec_id long, embedding array<double>, label int, id string, root string"


def frame(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 0, "x", "y") for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= ec.SIMILAR
    np.fill_diagonal(near, False)
    root = np.arange(len(x))
    while True:
        lower = np.minimum(root, np.where(near, root[None], len(x)).min(1))
        if (lower == root).all():
            return near.sum(1), root
        root = lower


def clusters(rng, sizes, width, spread):
    """Vectors around a centre each; chains of links arise within a cluster."""
    return np.concatenate([rng.normal(size=width) + spread * rng.normal(size=(n, width)) for n in sizes])


@pytest.mark.parametrize("width", [2, 16, 64])
def test_links_and_components_equal_brute_force(spark, width):
    rng = np.random.default_rng(width)
    x = clusters(rng, [1] * 400 + [2] * 60 + [9] * 30 + [300], width, 0.33)
    x = np.concatenate([x, x[:50], x[:20] * 3])  # copies, and the same directions at other lengths
    got = ec.embedding_classes(frame(spark, x)).toPandas().sort_values("vec_id")
    links, root = brute_force(x)
    assert got.n_links.sum() >= 0.999 * links.sum() and (got.n_links <= links).all()
    assert (got.component_id == root).mean() >= 0.999 and (got.kept == (got.vec_id == got.component_id)).all()


def test_full_caps_are_compared_in_blocks(spark, monkeypatch):
    x = clusters(np.random.default_rng(1), [1] * 100 + [400], 16, 0.3)
    whole = {tuple(r) for r in ec.embedding_classes(frame(spark, x)).collect()}
    monkeypatch.setattr(ec, "BLOCK", 50)
    assert {tuple(r) for r in ec.embedding_classes(frame(spark, x)).collect()} == whole


def test_filters_are_the_directions_a_vector_reaches():
    filters = ec.Filters(8, 3, 5, 0.3)
    left, right = codes = filters.code_words()
    directions = (left.reshape(8, 3, 5, 1) + right.reshape(8, 3, 1, 5)).reshape(8, -1)
    assert np.allclose(np.linalg.norm(directions, axis=0), 1)
    x = np.random.default_rng(2).normal(size=(40, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows, found = filters.holding(x, codes)
    assert list(zip(rows, found)) == list(zip(*np.nonzero(x @ directions >= 0.3)))


def test_larger_tables_get_smaller_caps():
    for n in (10, 10_000, 1_000_000, 100_000_000):
        filters = ec.plan_filters(n, 64)
        x = np.random.default_rng(3).normal(size=(200, 64))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        per_vector = len(filters.holding(x, filters.code_words())[0]) / len(x)
        assert 10 <= per_vector <= 45, n


def test_odd_vectors_have_no_links(spark):
    one = [1.0, 2.0, 3.0]
    vectors = [one, one, None, [], [0, 0, 0], [1, None, 3], [float("nan"), 2, 3], [float("inf"), 2, 3], [1, 2], [1e200, 2e200, 3e200], one, one]
    ids = [5, 4, *range(20, 27), 30, None, 30]
    got = ec.embedding_classes(frame(spark, vectors, ids)).collect()
    linked = [(5, 3, 4, False), (4, 3, 4, True), (30, 3, 4, False), (30, 3, 4, False)]
    alone = [(i, 0, i, True) for i in [*range(20, 27), None]]
    assert sorted(map(tuple, got), key=str) == sorted(linked + alone, key=str)
    assert ec.embedding_classes(frame(spark, vectors).filter("false")).count() == 0


def test_hardly_a_pair_right_at_the_threshold_is_missed(spark):
    rng = np.random.default_rng(4)
    x, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 3000, 64)))
    other -= (other * x).sum(1, keepdims=True) * x
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.9, 0.92, (3000, 1))
    near = cosine * x + np.sqrt(1 - cosine**2) * other
    got = ec.embedding_classes(frame(spark, np.concatenate([x, near])))
    assert got.filter("n_links = 1").count() >= 0.995 * 6000
