"""Labelled documents for the classifiers, and training on all of them in parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.base import fold, texts

#: About how many rows and bytes of text one task learns from.
PART_ROWS, PART_BYTES = 2048, 32 << 20
#: Most labelled IDs that are sent to every executor; more meet the documents in a shuffle.
SENT_IDS = 1_000_000

#: Bytes of the longest text to learn from.
LONGEST = 1 << 20


def training_sample(docs: DataFrame, labels: DataFrame, label: str, keep, folds: int, rows: int, *more: str) -> DataFrame:
    """Labelled documents to learn from: at most ``rows`` of each class.

    ``keep`` says which of the ``folds`` may be learnt from.  Rows are chosen
    by a hash of their ID, so the sample is the same on every run.  Null IDs
    and labels are no examples; an ID labelled twice takes its lower label, and
    one with several rows gives the first of its texts in text order.  Texts of over
    ``LONGEST`` bytes are left out, so the sample stays bounded.  ``more`` names
    further columns to return.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & keep(fold("doc_id", folds)))
    known = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("_label"))
    order = F.xxhash64("doc_id")
    chosen = [known.filter(F.col("_label") == y).orderBy(order, "doc_id").limit(rows) for y in (0, 1)]
    ids = chosen[0].unionAll(chosen[1]).withColumnRenamed("doc_id", "_id")  # at most twice ``rows``
    found = docs.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST).join(F.broadcast(ids), F.col("doc_id") == F.col("_id"))
    first = F.min(F.struct("text", *more)).alias("_first")
    return found.groupBy("doc_id", "_label").agg(first).select("doc_id", "_first.*", "_label")


def labelled_parts(docs: DataFrame, labels: DataFrame, label: str, keep, folds: int, *more: str) -> DataFrame:
    """Every labelled document to learn from, dealt by ID into parts that fit a task.

    ``keep`` says which of the ``folds`` may be learnt from.  Null IDs and
    labels are no examples; an ID labelled twice takes its lower label, and
    equal rows count once.  ``more`` names further columns to return.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & keep(fold("doc_id", folds)))
    known = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("_label"))
    if known.count() <= SENT_IDS:
        known = F.broadcast(known)
    sizes = docs.select("doc_id", F.octet_length("text").alias("_bytes")).join(known, "doc_id")
    rows, size = sizes.agg(F.count("*"), F.coalesce(F.sum("_bytes"), F.lit(0))).first()
    parts = 1 + max(rows // PART_ROWS, size // PART_BYTES)
    return docs.select("doc_id", "text", *more).join(known, "doc_id").repartition(parts, "doc_id").distinct()


def train_in_parts(parts: DataFrame, state: np.ndarray, learn: Callable, rounds: int) -> np.ndarray:
    """Train on all ``parts`` at once and average what they learnt, ``rounds`` times.

    ``parts`` holds ``doc_id``, ``_label`` and the bytes to learn from as ``example``.
    ``state`` has a row of values and a row of summed squared slopes.
    ``learn(examples, labels, state, seed)`` changes it in place by those of one
    part.  A value is averaged over the parts that moved it.
    """
    for seed in range(rounds):
        shared = parts.sparkSession.sparkContext.broadcast(state)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, seed=seed) -> Iterator[pa.RecordBatch]:
            examples = [x for b in batches for x in zip(b.column("doc_id").to_pylist(), texts(b, "example"), b.column("_label").to_pylist())]
            if examples:
                _, found, labels = zip(*sorted(examples))
                own = shared.value.copy()
                learn(found, np.array(labels, np.float64), own, seed)
                moved = np.flatnonzero((own != shared.value).any(0))
                # Multiples of a power of two add up to the same sum in any order.
                values = np.round(own[:, moved] * 2.0**30) / 2.0**30
                yield pa.RecordBatch.from_arrays([pa.array(moved), *map(pa.array, values)], ["place", "value", "slopes"])

        moved = parts.select("doc_id", "example", "_label").mapInArrow(run, "place long, value double, slopes double")
        moved = moved.groupBy("place").agg(F.avg("value").alias("value"), F.avg("slopes").alias("slopes")).toPandas()
        state = state.copy()
        state[:, moved["place"]] = moved[["value", "slopes"]].to_numpy().T
        shared.unpersist()
    return state
