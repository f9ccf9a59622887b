"""Ranked search for whole texts as queries, by one scan of the documents.

There is no index.  The terms of all items go into one Aho-Corasick automaton,
each with a space on both sides so that only whole words match, and one pass
over a document's text counts them all.  What is kept of a document are its
length and these counts.  A second pass over them scores the documents and
keeps each task's best for every item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.base import scratch, slices, table, texts

FOUND = 50
#: Bytes of item texts that are sent to every task at once; larger sets of items are searched in blocks.
ITEM_BYTES = 16 << 20
#: Documents that are scored together.
SCORED = 512
#: ASCII digits and letters, in lower case, and whatever isn't ASCII belong to terms; the rest parts them.
_FOLD = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256)).lower()


def folded(text: bytes) -> bytes:
    """Terms in lower case (A-Z only), with at least one space around each."""
    return b" %b " % text.translate(_FOLD)


@dataclass(frozen=True)
class Items:
    """Items and their terms, both by number; ``postings`` pairs them, by term."""

    ids: list
    terms: list[str]
    postings: np.ndarray

    @classmethod
    def of(cls, rows: list) -> "Items":
        by_id: dict = {}
        for item_id, text in rows:
            by_id.setdefault(item_id, set()).update(folded((text or "").encode()).decode().split(" "))
        terms = sorted(set().union(*by_id.values()) - {""})
        number = {term: i for i, term in enumerate(terms)}
        pairs = sorted((number[term], item) for item, its in enumerate(by_id.values()) for term in its if term)
        return cls(list(by_id), terms, np.array(pairs, np.int64).reshape(-1, 2))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term} ", i)
        found.make_automaton()
        return found


def _lists(parts: list, lengths: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32), pa.array(np.fromiter(parts, np.int32, len(parts))))


def scanned(docs: DataFrame, items: Items) -> DataFrame:
    """(doc_id, n, terms, counts): number of terms in each text, and how often it has each item term."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton() if shared.value.terms else None
        for batch in slices(batches):
            lengths, terms, counts, sizes = [], [], [], []
            for text in texts(batch):
                text = folded(text)
                letters = np.frombuffer(text, np.uint8) != 32
                lengths.append(int(np.count_nonzero(letters[1:] & ~letters[:-1])))
                found = Counter(term for _, term in automaton.iter(text.decode())) if automaton else {}
                terms += found
                counts += found.values()
                sizes.append(len(found))
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), _lists(terms, sizes), _lists(counts, sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, counts array<int>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each item; ties go to the smaller document."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - first < k]


def ranked(found: DataFrame, items: Items, item_type: str, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score) from the scanned documents."""
    spark = found.sparkSession
    total = found.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    n_docs, n_terms = total[0], total[1] or 1
    frequency = dict(found.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # a row per item term
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * frequency.get(t, 0) + 1))) for t in range(len(items.terms))], np.int64)
    shared = spark.sparkContext.broadcast((items, weight))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight = shared.value
        ends = np.searchsorted(items.postings[:, 0], np.arange(len(items.terms) + 1))
        best = np.zeros((3, 0), np.int64)  # item, score, document
        enough = np.ones(len(items.ids), np.int64)  # what a score must reach
        for whole in batches:
            for batch in (whole.slice(i, SCORED) for i in range(0, whole.num_rows, SCORED)):
                terms, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                row = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
                length = 50 + 50 * batch.column("n").to_numpy() * n_docs // n_terms
                gain = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * length[row]))
                # Each term counts for all items that have it.
                uses = ends[terms + 1] - ends[terms]
                at = np.repeat(ends[terms] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
                scores = np.zeros(batch.num_rows * len(items.ids), np.int64)
                np.add.at(scores, np.repeat(row, uses) * len(items.ids) + items.postings[at, 1], np.repeat(gain, uses))
                scores = scores.reshape(batch.num_rows, -1)
                doc, item = np.nonzero(scores >= enough)
                # Rows without an ID come last.
                ids = batch.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
                best = np.concatenate([best, [item, scores[doc, item], ids[doc]]], 1)
                best = best[:, _best(*best, k)]
                items_full, last = np.unique(best[0][::-1], return_index=True)
                full = np.bincount(best[0], minlength=len(items.ids))[items_full] >= k
                enough[items_full[full]] = best[1][::-1][last[full]]
        names = pa.array(items.ids, pa_type).take(pa.array(best[0]))
        docs = pa.array(best[2], mask=best[2] == np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays([names, docs, pa.array(best[1])], ["item_id", "doc_id", "score"])

    pa_type = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}[item_type]
    rows = found.filter(F.size("terms") > 0).mapInArrow(score, f"item_id {item_type}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    rows = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return rows.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = FOUND) -> DataFrame:
    """The ``k`` best documents of each item: (item_id, rank, doc_id, score).

    Scores weigh how rare an item's terms are and how often a document of its
    length has them, in whole numbers; ties go to the smaller ID.  Documents
    that share no term with an item aren't found for it.  Null and empty texts
    have no terms.  Items that repeat an ID are one item with all their terms;
    repeated documents are ranked one by one, and those without an ID last.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES) or 1
    folder, parts = scratch(docs.sparkSession, "lexical_search"), []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        chosen = Items.of(rows)
        scanned(docs, chosen).write.parquet(f"{folder}/{block}")
        parts.append(ranked(docs.sparkSession.read.parquet(f"{folder}/{block}"), chosen, item_type, k))
    return reduce(DataFrame.unionAll, parts)


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return search(table(spark, location, "documents"), table(spark, location, "benchmark"))
