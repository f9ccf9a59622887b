"""Quality classifier: a factorisation machine over words and text structure.

A text is a sparse vector: hashed words weighted by their share of the text,
and one-hot bins of structure statistics (case, symbols, repetition, line
shape, length).  The machine scores single features and all their pairs; the
pairs cost linear time, as half of (sum of factors)^2 minus sum of squares.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.base import fold, slices, table, texts
from campusflow.llm.labelled import training_sample

WORDS = 1 << 15
BINS = 12
#: Most labelled rows of each class that the training reads.
TRAIN_ROWS = 3000
FOLDS, HELD_OUT = 3, 1
_CACHED_WORDS = 300_000
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
_UPPER = bytes(range(65, 91))
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_DIGITS = b"0123456789"


class _Buckets(dict):
    """Word to hash bucket; remembers a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        bucket = crc32(word) % WORDS
        if len(self) < _CACHED_WORDS:
            self[word] = bucket
        return bucket


def _share(text: bytes, chars: bytes) -> float:
    return 1 - len(text.translate(None, chars)) / len(text)


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Statistics between 0 and 1 that don't depend on the language."""
    if not words:
        return [0.0] * 9
    lines = [x for x in text.split(b"\n") if x.strip()]
    n = len(words)
    letters = _share(text, _LETTERS)
    return [
        _share(text, _UPPER) / max(letters, 1e-9) if letters else 0.0,
        min(1.0, 4 * _share(text, _SYMBOLS)),
        min(1.0, 4 * _share(text, _DIGITS)),
        len(set(words)) / n,
        len(set(lines)) / max(len(lines), 1),
        min(1.0, sum(map(len, words)) / n / 20),
        min(1.0, np.log1p(n / max(len(lines), 1)) / 8),
        min(1.0, sum(len(w) == w.count(w[:1]) for w in words) / n * 4),
        min(1.0, np.log1p(n) / 12),
    ]


STATS = 9
FEATURES = WORDS + STATS * BINS


def features(batch: list[bytes], buckets: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of everything that isn't zero."""
    rows, ids, values = [], [], []
    for row, text in enumerate(batch):
        words = text.split()
        if words:
            seen, counts = np.unique(np.fromiter(map(buckets.__getitem__, words), np.int64, len(words)), return_counts=True)
            ids.append(seen)
            values.append(counts / np.sqrt(np.square(counts.astype(np.float64)).sum()))
        stats = np.minimum((np.array(structure(text, words)) * BINS).astype(np.int64), BINS - 1)
        ids.append(WORDS + np.arange(STATS) * BINS + stats)
        values.append(np.full(STATS, 1 / np.sqrt(STATS)))
        rows.append(np.full((len(seen) if words else 0) + STATS, row))
    if not batch:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return np.concatenate(rows), np.concatenate(ids), np.concatenate(values)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row, and the sums of factors that the gradient needs."""
        linear = np.bincount(rows, self.weights[ids] * values, n)
        scaled = self.factors[ids] * values[:, None]
        sums = np.stack([np.bincount(rows, scaled[:, f], n) for f in range(scaled.shape[1])], 1)
        squares = np.bincount(rows, np.square(scaled).sum(1), n)
        return self.bias + linear + 0.5 * (np.square(sums).sum(1) - squares), sums

    def score(self, batch: list[bytes], buckets: dict) -> np.ndarray:
        odds, _ = self.raw(*features(batch, buckets), len(batch))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(examples: list[bytes], labels: np.ndarray, rank: int = 6, epochs: int = 12, seed: int = 7) -> FactorisationMachine:
    """Adagrad on the logistic loss; both classes weigh the same."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, rank)))
    if not len(labels) or labels.min() == labels.max():  # nothing to tell apart
        model.factors[:] = 0
        model.bias = 0.0 if not len(labels) else (3.0 if labels[0] else -3.0)
        return model
    buckets = _Buckets()
    rows, ids, values = features(examples, buckets)
    ends = np.searchsorted(rows, np.arange(len(examples) + 1))
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    past_w, past_v, past_b = np.full(FEATURES, 1e-4), np.full((FEATURES, rank), 1e-4), 1e-4
    size, rate, decay = 32, 0.1, 1e-4
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for start in range(0, len(order), size):
            chosen = order[start : start + size]
            at = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in chosen])
            r = np.repeat(np.arange(len(chosen)), ends[chosen + 1] - ends[chosen])
            i, x = ids[at], values[at]
            odds, sums = model.raw(r, i, x, len(chosen))
            slope = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[chosen]) * weight[chosen] / len(chosen)
            used, place = np.unique(i, return_inverse=True)
            g = slope[r] * x
            step = np.bincount(place, g) + decay * model.weights[used]
            past_w[used] += step**2
            model.weights[used] -= rate * step / np.sqrt(past_w[used])
            pair = g[:, None] * (sums[r] - model.factors[i] * x[:, None])
            step = np.stack([np.bincount(place, pair[:, f]) for f in range(rank)], 1) + decay * model.factors[used]
            past_v[used] += step**2
            model.factors[used] -= 0.5 * rate * step / np.sqrt(past_v[used])
            past_b += slope.sum() ** 2
            model.bias -= rate * slope.sum() / np.sqrt(past_b)
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> FactorisationMachine:
    """Learn ``labels.quality`` from a bounded sample outside the held-out fold.

    One task reads the sample and trains, which leaves the driver's memory alone.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches, schema).sort_by("doc_id")
        found = train([(t or "").encode() for t in sample["text"].to_pylist()], sample["_label"].to_numpy().astype(np.float64))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(vars(found))])], ["model"])

    sample = training_sample(docs, labels, "quality", lambda f: f != HELD_OUT, FOLDS, rows)
    sample = sample.select(F.col("doc_id").cast("string").alias("doc_id"), "text", "_label")
    schema = pa.schema([("doc_id", pa.string()), ("text", pa.string()), ("_label", pa.int32())])
    found = sample.repartition(1).mapInArrow(learn, "model binary").first()  # at most twice ``rows``
    return FactorisationMachine(**pickle.loads(found.model)) if found else train([], np.zeros(0))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    Only the text is looked at.  Null and empty texts share one score;
    repeated rows are scored alike; no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # fixed size, see FEATURES

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, buckets = FactorisationMachine(**shared.value), _Buckets()
        for batch in slices(batches):
            found = model.score(texts(batch), buckets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {ids}, score double")
    return scored.select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, buckets = FactorisationMachine(**shared.value), _Buckets()
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(texts(batch), buckets) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document of the corpus."""
    docs = table(spark, location, "documents")
    return score_quality(docs, fit(docs, table(spark, location, "labels")))
