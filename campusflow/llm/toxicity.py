"""Toxicity classifier: a small convolutional network over hashed words.

A word is embedded from hashes of itself and of its beginnings, so inflected
forms share what is learnt.  The embedding begins as counted evidence and is
trained together with the layers above it.  Filters over one, two and three neighbouring
words respond to each place of the text, the strongest response of each
filter is kept, and a logistic layer turns these into a score.  Since one
insult can settle a long text, the maximum and not the mean decides.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusflow.llm.base import cut, fold, slices, table, texts
from campusflow.llm.labelled import labelled_parts, train_in_parts

BUCKETS = 1 << 16  # a bucket fits two bytes
#: Bytes of a word's beginning that are hashed beside the whole word.
STARTS = (4, 5, 6)
PARTS = 1 + len(STARTS)
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Times that the parts' networks are averaged, and passes over a part's texts before each time.
ROUNDS, EPOCHS = 4, 2
FOLDS, HELD_OUT = 5, 0
#: Step sizes of the layers and of the embedding, and what draws the embedding back to the counted evidence.
RATE, EMBEDDING_RATE, EMBEDDING_DECAY = 0.05, 0.02, 1e-3
_CACHED_WORDS = 200_000
_EACH = np.arange(FILTERS)
#: For each filter the width of its window, and for each word of these windows its offset.
_WINDOW = np.repeat(WIDTHS, FILTERS)
_OFFSET = np.concatenate([np.arange(w) for w in _WINDOW])
_STRIP = b".,;:!?\"'()[]{}<>*|-"


def word_parts(word: bytes) -> list[int]:
    """Hash buckets of a word and its beginnings; a short word repeats itself."""
    return [crc32(word) % BUCKETS, *[crc32(word[:n], n) % BUCKETS for n in STARTS]]


def split(text: bytes) -> list[bytes]:
    return text.lower().split()


@dataclass
class ConvolutionalNet:
    """``evidence`` embeds hash buckets; the rest are the layers above."""

    evidence: np.ndarray  # bucket -> embedding, begun as log-odds of toxic against clean texts
    filters: list[np.ndarray] = field(default_factory=list)  # for each width: (width * PARTS, FILTERS)
    shifts: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray = None
    bias: float = 0.0
    thresholds: dict = field(default_factory=dict)  # language -> score from which a text is flagged

    def pooled(self, embedded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter, and where it begins."""
        n = len(embedded)
        padded = np.zeros((max(n, WIDTHS[-1]) + WIDTHS[-1] - 1, PARTS))
        padded[:n] = embedded
        # Each filter's answer to single words at each place of its window, a row for each.
        answers = np.concatenate([k.reshape(-1, PARTS, FILTERS).transpose(0, 2, 1).reshape(-1, PARTS) for k in self.filters]) @ padded.T
        best, places, row = [], [], 0
        for width, shift in zip(WIDTHS, self.shifts):
            ends = max(n, width)
            response = answers[row : row + FILTERS, :ends]
            for i in range(1, width):
                response = response + answers[row + i * FILTERS : row + (i + 1) * FILTERS, i : i + ends]
            row += width * FILTERS
            at = response.argmax(1)
            places.append(at)
            best.append(response[_EACH, at] + shift)
        return np.maximum(np.concatenate(best), 0), np.concatenate(places)

    def score(self, embedded: np.ndarray) -> float:
        odds = self.pooled(embedded)[0] @ self.weights + self.bias
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


class _Words(dict):
    """Word to row of a growing table of hash buckets, bounded in size."""

    def __init__(self):
        super().__init__()
        self.table = array("H")

    def __missing__(self, word: bytes) -> int:
        self[word] = row = len(self)
        self.table.extend(word_parts(word.strip(_STRIP) or word))
        return row

    def buckets(self, text: bytes) -> np.ndarray:
        """Hash buckets of each word of a text."""
        if len(self) > _CACHED_WORDS:
            self.clear()
            self.table = array("H")
        rows = np.array([self[word] for word in split(text)], np.int64)
        return np.frombuffer(self.table, np.uint16).reshape(-1, PARTS).take(rows, 0)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """Smoothed towards 0 where a bucket was seen in few texts."""
    share = 2 * n_toxic / max(n_toxic + n_clean, 1), 2 * n_clean / max(n_toxic + n_clean, 1)
    return np.log((np.maximum(toxic, 0) + share[0]) / (np.maximum(clean, 0) + share[1])) - np.log(max(n_toxic, 1) / max(n_clean, 1))


def slopes(net: ConvolutionalNet, x: np.ndarray, label: float) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Slopes of the log loss of one embedded text.

    Gives those of filters, shifts, weights and bias, then the words that responses
    came from (-1 for beyond the text) and the slopes of their embeddings.
    """
    best, at = net.pooled(x)
    odds = float(best @ net.weights) + net.bias
    d = 1 / (1 + math.exp(-min(max(odds, -30), 30))) - label
    back = (d * net.weights * (best > 0)).reshape(len(WIDTHS), FILTERS)
    places = at.repeat(_WINDOW) + _OFFSET
    inside = places < len(x)
    places = np.where(inside, places, -1)
    found = x.take(places, 0) * inside[:, None] if len(x) else np.zeros((len(places), PARTS))
    kernels, embedded, start = [], [], 0
    for width, kernel, g in zip(WIDTHS, net.filters, back):
        kernels.append((found[start : start + width * FILTERS].reshape(FILTERS, -1) * g[:, None]).T)
        embedded.append((kernel.T * g[:, None]).reshape(-1, PARTS))
        start += width * FILTERS
    return [*kernels, *back, d * best, np.array([d])], places, np.concatenate(embedded)


def with_buckets(docs: DataFrame) -> DataFrame:
    """``docs`` with the hash buckets of their words, as bytes named ``example``, in place of ``text``."""
    kept = docs.drop("text")
    names = [*kept.columns, "example"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in slices(batches, most=1 << 20):
            found = pa.array([words.buckets(t).tobytes() for t in texts(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(batch.column, names[:-1]), found], names)

    return docs.mapInArrow(encode, StructType(kept.schema.fields).add("example", "binary"))


def buckets_of(example: bytes) -> np.ndarray:
    return np.frombuffer(example, np.uint16).reshape(-1, PARTS)


def count_evidence(parts: DataFrame) -> np.ndarray:
    """How many clean and toxic texts hold each bucket; the last column counts the texts themselves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for example, label in zip(texts(batch, "example"), batch.column("_label").to_pylist()):
                seen[label, np.append(np.unique(buckets_of(example)), BUCKETS)] += 1
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, seen[:, used])], ["bucket", "clean", "toxic"])

    found = parts.select("example", "_label").mapInArrow(count, "bucket long, clean long, toxic long")
    found = found.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    counts = np.zeros((2, BUCKETS + 1))
    counts[:, found["bucket"]] = found[["clean", "toxic"]].to_numpy().T
    return counts


def layers(state: np.ndarray) -> list[np.ndarray]:
    """Filters, shifts, weights, bias and what training adds to the evidence, as views of one vector."""
    shapes = [*[(w * PARTS, FILTERS) for w in WIDTHS], *[(FILTERS,) for _ in WIDTHS], (len(WIDTHS) * FILTERS,), (1,), (BUCKETS,)]
    ends = np.cumsum([np.prod(s) for s in shapes])
    return [x.reshape(s) for x, s in zip(np.split(state[: ends[-1]], ends[:-1]), shapes)]


def _net(evidence: np.ndarray, values: list[np.ndarray]) -> ConvolutionalNet:
    n = len(WIDTHS)
    return ConvolutionalNet(evidence, values[:n], values[n : 2 * n], values[2 * n], float(values[2 * n + 1][0]))


def learn(examples: list[bytes], labels: np.ndarray, state: np.ndarray, seed: int, counts: np.ndarray) -> None:
    """Fit embedding, filters and output to the texts by gradient steps.

    A training text is embedded with its own counts taken out.  Otherwise its
    rare words would give its label away and the filters would trust them.
    """
    rng = np.random.default_rng(seed)
    (clean, toxic), (n_clean, n_toxic) = counts[:, :-1], counts[:, -1]
    own = [_log_odds(toxic, clean - 1, n_toxic, n_clean - 1), _log_odds(toxic - 1, clean, n_toxic - 1, n_clean)]
    *values, learnt = layers(state[0])  # views, so that steps change the state
    *past, past_learnt = layers(state[1])
    net = _net(learnt, values)
    parts = [buckets_of(x) for x in examples]
    # Between equal classes and equal texts: toxic texts are rare, false alarms costly.
    weight = np.sqrt(np.where(labels == 1, 0.5 / n_toxic, 0.5 / n_clean) * (n_toxic + n_clean))
    for _ in range(EPOCHS):
        order = rng.permutation(len(examples))
        for start in range(0, len(order), 16):
            total, buckets, moves = [np.zeros(v.shape) for v in values], [], []
            for i in order[start : start + 16]:
                x = own[int(labels[i])].take(parts[i]) + learnt.take(parts[i])
                found, at, embedded = slopes(net, x, labels[i])
                for t, g in zip(total, found):
                    t += g * weight[i] / 16
                inside = at >= 0
                buckets.append(parts[i][at[inside]].ravel())
                moves.append(embedded[inside].ravel() * weight[i] / 16)
            for v, g, p in zip(values, total, past):
                if v is not values[-1]:  # the bias is free
                    g += 1e-4 * v
                p += g * g
                v -= RATE * g / np.sqrt(p)
            net.bias = float(values[-1][0])
            used, where = np.unique(np.concatenate(buckets), return_inverse=True)
            g = np.bincount(where, np.concatenate(moves), len(used)) + EMBEDDING_DECAY * learnt[used]
            past_learnt[used] += g * g
            learnt[used] -= EMBEDDING_RATE * g / np.sqrt(past_learnt[used])


def train(parts: DataFrame) -> ConvolutionalNet:
    """Count evidence for each bucket over all texts, then fit the layers to all of them."""
    rng = np.random.default_rng(5)
    counts = count_evidence(parts)
    n_clean, n_toxic = counts[:, -1]
    size = sum(w * PARTS * FILTERS + 2 * FILTERS for w in WIDTHS) + 1 + BUCKETS
    state = np.stack([np.zeros(size), np.full(size, 1e-3)])
    values = layers(state[0])
    for kernel in values[: len(WIDTHS)]:
        kernel[:] = np.abs(rng.normal(0.1, 0.1, kernel.shape))
    if not n_toxic or not n_clean:  # nothing to tell apart
        values[-2][:] = 0.0 if n_toxic == n_clean else (3.0 if n_toxic else -3.0)
        return _net(np.zeros(BUCKETS, np.float32), values)
    values[-3][:] = 0.1
    state = train_in_parts(parts, state, partial(learn, counts=counts), ROUNDS)
    *values, learnt = layers(state[0])
    return _net((_log_odds(counts[1, :-1], counts[0, :-1], n_toxic, n_clean) + learnt).astype(np.float32), values)


def calibrate(scored: DataFrame) -> dict:
    """For each language, the threshold with the best balance of both classes.

    Scores count to four decimals.  A language with examples of one class only
    keeps 0.5.
    """
    counts = scored.groupBy("lang", F.round("score", 4).alias("score")).agg(F.count("*").alias("n"), F.sum("_label").alias("toxic"))
    by_lang, thresholds = {}, {}
    for r in counts.collect():  # at most 10,001 rows for each language
        by_lang.setdefault(r.lang, []).append((r.score, r.toxic, r.n - r.toxic))
    for lang, rows in by_lang.items():
        s, toxic, clean = np.array(sorted(rows), np.float64).T
        if toxic.sum() and clean.sum():
            cuts = np.unique(np.concatenate([[0.5], (s[1:] + s[:-1]) / 2]))
            below = np.searchsorted(s, cuts)
            caught, passed = 1 - np.append(0, toxic.cumsum())[below] / toxic.sum(), np.append(0, clean.cumsum())[below] / clean.sum()
            good = cuts[caught + passed >= (caught + passed).max() - 1e-9]
            thresholds[lang] = float(good[np.abs(good - 0.5).argmin()])
    return thresholds


def fit(docs: DataFrame, labels: DataFrame) -> ConvolutionalNet:
    """Learn ``labels.toxic`` from every labelled document outside the held-out fold.

    The network learns from four fifths of them; the others set the thresholds.
    """
    parts = labelled_parts(docs, labels, "toxic", lambda f: f != HELD_OUT, FOLDS, "lang")
    parts = cut(with_buckets(parts))
    aside = fold("doc_id", 100) < 20
    net = train(parts.filter(~aside))
    net.thresholds = calibrate(_with_scores(parts.filter(aside).select("lang", "_label", "example"), net, "example"))
    return net


def _with_scores(docs: DataFrame, net: ConvolutionalNet, source: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``flagged`` in place of ``source``, which holds texts or their buckets."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(net))  # fixed size, see BUCKETS
    kept = docs.drop(source)
    names = [*kept.columns, "score", "flagged"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ConvolutionalNet(**shared.value)
        buckets = _Words().buckets if source == "text" else buckets_of
        for batch in slices(batches, source, most=1 << 20):
            found = np.array([model.score(model.evidence.take(buckets(x))) for x in texts(batch, source)], np.float64)
            cuts = np.array([model.thresholds.get(x, 0.5) for x in batch.column("lang").to_pylist()])
            yield pa.RecordBatch.from_arrays([*map(batch.column, names[:-2]), pa.array(found), pa.array(found >= cuts)], names)

    return docs.mapInArrow(score, StructType(kept.schema.fields).add("score", "double").add("flagged", "boolean"))


def score_toxicity(docs: DataFrame, net: ConvolutionalNet) -> DataFrame:
    """(doc_id, held_out, score, predicted, flagged) for every row of ``docs``.

    The score looks at the text alone.  ``predicted`` cuts it at 0.5,
    ``flagged`` at the threshold of the row's language.  Null and empty texts
    share one score; repeated rows are scored alike; no rows give no rows.
    """
    return _with_scores(docs.select("doc_id", "lang", "text"), net).select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "flagged",
    )


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score of every document of the corpus."""
    docs = table(spark, location, "documents")
    return score_toxicity(docs, fit(docs, table(spark, location, "labels")))
