"""Passages that repeat over and over: runs of words with a period.

A run is a stretch of words that equals itself moved by ``period`` words, that
neither neighbour extends, and that holds its period at least ``REPEATS``
times.  Every run has a Lyndon word as root: a word that is smaller than all
its own ends, in the order of the vocabulary or in its reverse.  So the longest
Lyndon word at each place, in both orders, is a candidate period, and all that
is left is how far it carries to both sides.  Suffix trees of the words and of
their reversal answer this in constant time: two suffixes agree down to their
lowest common ancestor.

Trees are only built over stretches in which groups of three words keep coming
back, since every run lies whole within one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.base import slices, texts

#: A run holds its period this often and has this many words, at least.
REPEATS, SHORTEST = 4, 6
_GRAM = 3


def _long_enough(period):
    return np.maximum(REPEATS * period, SHORTEST)


def repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint [start, stop) that hold all runs, each run whole within one.

    In a run with period ``q``, three words in a row come back after at most
    ``q`` words, up to the last period.  For each power of two ``q``, such
    stretches are kept if they are long enough for a period of over ``q / 2``.
    """
    n = len(words) - _GRAM + 1
    if n <= 1:
        return []
    base = int(words.max()) + 1
    grams = (words[:n].astype(np.uint64) * np.uint64(base) + words[1 : n + 1].astype(np.uint64)) * np.uint64(base)
    grams += words[2 : n + 2].astype(np.uint64)  # beyond 2**64 some get equal, which only adds stretches
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    gap = np.full(n, len(words))
    gap[order[again]] = order[again + 1] - order[again]

    def within(most: int) -> tuple[np.ndarray, np.ndarray]:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gap <= most, [False]])))
        return edges[::2], edges[1::2]

    def needed(period: int) -> int:
        return int(_long_enough(period)) - period - _GRAM + 1

    starts, stops = within(len(words) - 1)
    longest, found, period = (stops - starts).max(initial=0), [], 1
    while needed(period // 2 + 1) <= longest:
        starts, stops = within(period)
        kept = stops - starts >= needed(period // 2 + 1)
        found += zip(starts[kept].tolist(), np.minimum(stops[kept] + period + _GRAM - 1, len(words)).tolist())
        period *= 2
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def suffix_tree(symbols: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of symbols below ``width``, the last of which occurs once.

    Gives ``{node * width + first symbol of the edge: child}``, and where the
    edge into each node starts and stops in the symbols.  The root is node 0;
    leaves stop at the end, and are made in the order of their suffixes.
    """
    end = len(symbols)
    start, stop, link, child = [0], [0], [0], {}
    node = edge = length = pending = 0
    for i, symbol in enumerate(symbols):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            slot = node * width + symbols[edge]
            below = child.get(slot)
            if below is None:
                child[slot] = len(start)
                start.append(i)
                stop.append(end)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[below]
                span = stop[below] - first
                if length >= span:
                    node = below
                    edge += span
                    length -= span
                    continue
                if symbols[first + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(start)
                start += (first, i)
                stop += (first + length, end)
                link += (0, 0)
                child[slot] = middle
                child[middle * width + symbol] = middle + 1
                start[below] = first + length
                child[middle * width + symbols[first + length]] = below
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return child, start, stop


class CommonPrefixes:
    """How many words two suffixes have in common, in constant time.

    A walk around the suffix tree meets the leaves in the order of their
    suffixes.  The least depth on the way from one leaf to another is that of
    their lowest common ancestor; a table of minima over powers of two finds it.
    """

    def __init__(self, words: np.ndarray):
        size = len(words) + 1
        symbols = [*(words + 1).tolist(), 0]  # the end counts as the smallest word
        width = int(words.max()) + 2
        child, start, stop = suffix_tree(symbols, width)
        slots = np.fromiter(child, np.int64, len(child))
        slots.sort()
        below = [child[slot] for slot in slots.tolist()]
        firsts = np.searchsorted(slots, np.arange(len(start) + 1) * width).tolist()
        ordered, least = [], []
        # (node, depth of its parent, depth shared with the leaf before)
        path = [(0, 0, 0)]
        while path:
            node, depth, shared = path.pop()
            depth += stop[node] - start[node]
            first, last = firsts[node], firsts[node + 1]
            if first == last:
                ordered.append(size - depth)
                least.append(shared)
            else:
                path += [(below[at], depth, depth) for at in range(last - 1, first, -1)]
                path.append((below[first], depth, shared))
        self.rank = np.empty(size, np.int64)
        self.rank[ordered] = np.arange(size)
        self._minima = [np.array(least)]
        while 2 << len(self._minima) <= 2 * size:
            last, half = self._minima[-1], 1 << (len(self._minima) - 1)
            self._minima.append(np.minimum(last[:-half], last[half:]) if half < len(last) else last)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self._minima[k][low[at]], self._minima[k][high[at] - (1 << k)])
        return found


def _next_smaller(values: list[int]) -> np.ndarray:
    """Place of the next smaller value for each; past the end if there is none."""
    found, open_ = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found)


def runs_within(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs, from Lyndon roots."""
    _, words = np.unique(words, return_inverse=True)
    n = len(words)
    ahead = CommonPrefixes(words)
    # The longest Lyndon word at a place ends where the next smaller suffix starts.
    roots = [_next_smaller((way * ahead.rank).tolist())[:n] for way in (1, -1)]
    start = np.tile(np.arange(n), 2)
    period = np.concatenate(roots) - start
    possible = (_long_enough(period) <= n) & (start + period <= n)  # the end is no part of a root
    start, period = start[possible], period[possible]
    forth = ahead(start, start + period)
    behind = CommonPrefixes(words[::-1])
    back = behind(n - start, n - start - period)
    length = period + forth + back
    whole = length >= _long_enough(period)
    return np.unique(np.stack([start - back, length, period], 1)[whole], axis=0)


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs of a text, by start, then period."""
    parts = [runs_within(words[a:b]) + [a, 0, 0] for a, b in repetitive_stretches(words)]
    found = np.concatenate([np.zeros((0, 3), np.int64), *parts])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, found, collapsed = [0], [], []
        for text in texts(batch):
            words = text.split()
            numbers: dict[bytes, int] = {}
            ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
            runs = find_runs(ids)
            if len(runs):
                repeats = np.zeros(len(words) + 1, np.int64)
                np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(repeats)[:-1] == 0)]
            found.append(runs)
            counts.append(counts[-1] + len(runs))
            collapsed.append(b" ".join(words))
        columns = np.concatenate([np.zeros((0, 3), np.int64), *found])
        spans = pa.StructArray.from_arrays([pa.array(c) for c in columns.T.copy()], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(np.array(counts, np.int32), spans)
        # UTF-8 is only cut at white space, which is ASCII.
        text = pa.array(collapsed, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, text], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed): the runs of each text and the text without its repeats.

    Words are parted by ASCII white space and numbered from 0.  ``runs`` holds
    (start, length, period) by start, then period.  ``collapsed`` keeps the
    first period of each run and joins the words by one space.  Null counts as
    empty; repeated rows are searched one by one.

    A search takes about 1 KB of memory for each word of the longest stretch
    that repeats.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ids}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_search, schema)


def run_report(found: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the most repetitive one, and digests of
    all runs and of the collapsed text."""

    def more_repetitive(a: Column, b: Column) -> Column:
        order = b["length"] * a["period"] - a["length"] * b["period"]
        order = F.when(order != 0, order).otherwise(a["start"] - b["start"])
        return F.signum(F.when(order != 0, order).otherwise(a["period"] - b["period"])).cast("int")

    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.withColumn("best", F.get(F.array_sort("runs", more_repetitive), F.lit(0)))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
