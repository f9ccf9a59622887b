"""Near-duplicate embeddings by spherical-cap filters.

A filter is a random direction and catches the vectors in a cap around it.
Vectors at a small angle mostly lie in some cap together, so only the vectors
of one cap are compared.  Directions come from product codes: the space is
turned at random and cut in two halves, and every pair of a left and a right
code word is a direction.  All caps that hold a vector are then found from the
two short lists of its products with the code words, without trying every
direction.

With more vectors the caps get smaller, and there are more of them, so a cap
always holds about ``CAP_VECTORS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.base import cut, table
from campusflow.llm.neighbours import usable
from campusflow.operators.graph import components

SIMILAR = 0.9
#: Vectors that a cap holds on average, and the largest share of all that it may hold.
CAP_VECTORS, CAP_SHARE = 1500, 0.1
#: Caps that two vectors at the threshold share on average; they share none about once in a thousand times.
SHARED_CAPS = 10
#: Turns of the space, at least.  Filters of one turn depend on each other, so a few large codes would miss more.
TURNS = 24
#: Vectors of a cap that are compared in one task; fuller caps are cut into blocks.
BLOCK = 4096
#: Full caps above this many are joined by shuffle in place of broadcast.
BROADCAST_ROWS = 1_000_000
_SLICE = 512


@dataclass(frozen=True)
class Filters:
    """``turns`` codes of ``words`` x ``words`` directions, and how far a vector must reach along one."""

    width: int
    turns: int
    words: int
    height: float

    def code_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Left and right halves of the directions, as columns (width, turns * words)."""
        rng = np.random.default_rng(7)
        halves: tuple[list, list] = ([], [])
        for _ in range(self.turns):
            turn = np.linalg.qr(rng.normal(size=(self.width, self.width)))[0]
            for found, axes in zip(halves, np.array_split(turn, 2, axis=1)):
                words = rng.normal(size=(axes.shape[1], self.words))
                found.append(axes @ (words / np.linalg.norm(words, axis=0)) / np.sqrt(2))
        return np.concatenate(halves[0], 1), np.concatenate(halves[1], 1)

    def holding(self, x: np.ndarray, codes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of all caps that hold the unit vectors ``x``, in this order."""
        left, right = ((x @ half).reshape(-1, self.words) for half in codes)  # a row per vector and turn
        order = np.argsort(right, axis=1)
        right = np.take_along_axis(right, order, 1)
        list_, word = np.nonzero(left + right[:, -1:] >= self.height)
        # All lists in one ascending array: products lie within [-1, 1], so lists 4 apart never mix.
        ascending = (right + 4.0 * np.arange(len(right))[:, None]).ravel()
        start = np.searchsorted(ascending, self.height - left[list_, word] + 4.0 * list_)
        caught = np.maximum((list_ + 1) * self.words - start, 0)
        place = np.repeat(start - np.cumsum(caught) + caught, caught) + np.arange(caught.sum())
        list_, word = np.repeat(list_, caught), np.repeat(word, caught)
        filters = (list_ % self.turns * self.words + word) * self.words + order.ravel()[place]
        rows = list_ // self.turns
        by_row = np.lexsort((filters, rows))
        return rows[by_row], filters[by_row]


def plan_filters(vectors: int, width: int) -> Filters:
    """Filters for so many vectors of ``width`` components.

    The share of a sphere in a cap, and that of the pairs at the threshold in
    it, follow from how one component of a random unit vector is spread.
    """
    width = max(width, 8)  # shorter vectors are filled up with zeros
    u = np.linspace(-1, 1, 200_001)

    def beyond(dimensions: int) -> np.ndarray:
        """Share of unit vectors whose first component is at least ``u``."""
        density = (1 - u * u) ** ((dimensions - 3) / 2)
        return np.cumsum(density[::-1])[::-1] / density.sum()

    share, sideways = beyond(width), beyond(width - 1)
    at = int(np.searchsorted(-share, -min(CAP_SHARE, CAP_VECTORS / max(vectors, 1))))
    inside = u[at:-1]
    lacking = (u[at] - SIMILAR * inside) / np.sqrt((1 - SIMILAR**2) * (1 - inside**2))
    both = np.sum(-np.diff(share[at:]) * np.interp(lacking, u, sideways, left=1, right=0))
    directions = SHARED_CAPS / both
    words = max(2, int(np.sqrt(directions / TURNS)))
    return Filters(width, int(np.ceil(directions / words**2)), words, float(u[at]))


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of an Arrow list column, scaled to length 1 and filled up to ``width``."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # very long vectors have no finite square
    x /= np.sqrt(np.square(x).sum(1, keepdims=True))
    return np.pad(x, ((0, 0), (0, max(width - x.shape[1], 0))))


def _with_caps(vectors: DataFrame, filters: Filters) -> DataFrame:
    """Add ``caps``: the filters that hold each vector, in ascending order."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = filters.code_words()
        for whole in batches:
            for batch in (whole.slice(i, _SLICE) for i in range(0, whole.num_rows, _SLICE)):
                rows, found = filters.holding(unit_rows(batch.column("vector"), filters.width), codes)
                ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
                caps = pa.ListArray.from_arrays(ends, pa.array(found, pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, caps], [*batch.schema.names, "caps"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(find, f"{schema}, caps array<long>")


def _seen(earlier: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Which of the chosen rows share an earlier cap, where they have been compared."""
    lists = earlier.take(pa.array(rows))
    owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    caps = lists.flatten().to_numpy()
    order = np.argsort(caps, kind="stable")
    seen = np.zeros((len(rows), len(rows)), bool)
    for group in np.split(owner[order], np.flatnonzero(np.diff(caps[order])) + 1):
        if len(group) > 1:
            seen[np.ix_(group, group)] = True
    return seen


def _compare(rows: pa.Table) -> pa.Table:
    """Links of the vectors of one cap (or of two blocks of a full one).

    Gives each linked vector the number of vectors it is linked to here for
    the first time, and the smallest ID that these links lead to.
    """
    rows = rows.combine_chunks().sort_by("id")
    vectors = rows["vector"].combine_chunks()
    x = unit_rows(vectors, 0)
    near = np.concatenate([x[i : i + _SLICE] @ x.T >= SIMILAR for i in range(0, len(x), _SLICE)])
    np.fill_diagonal(near, False)
    if rows["low"][0] != rows["high"][0]:
        block = rows["block"].to_numpy()
        near &= block[:, None] != block[None]  # each block by itself is another task's
    linked = np.flatnonzero(near.any(1))
    near = near[np.ix_(linked, linked)]
    near &= ~_seen(rows["earlier"].combine_chunks(), linked)
    copies = rows["copies"].to_numpy()[linked]
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        reached = np.array([i]) if root[i] < 0 else np.zeros(0, int)
        while len(reached):
            root[reached] = i
            reached = np.flatnonzero(near[reached].any(0) & (root < 0))
    ids = rows["id"].to_numpy()[linked]
    new = near.any(1)
    return pa.table({"id": ids[new], "links": (near @ copies)[new], "root": ids[root[new]]})


def _links(caught: DataFrame) -> DataFrame:
    """(id, links, root) from every cap that holds several vectors."""
    rows = caught.select("id", "copies", "vector", "caps", F.posexplode("caps").alias("at", "cap"))
    full = caught.select(F.explode("caps").alias("cap")).groupBy("cap").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK)
    full = cut(full.select(F.col("cap").alias("_cap"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    full = F.broadcast(full) if full.count() <= BROADCAST_ROWS else full
    rows = rows.join(full, F.col("cap") == F.col("_cap"), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = rows.select(
        "cap",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "block",
        "id",
        "copies",
        "vector",
        F.slice("caps", F.lit(1), F.col("at")).alias("earlier"),
    )
    return cells.groupBy("cap", "low", "high").applyInArrow(_compare, "id long, links long, root long")


def embedding_classes(vectors: DataFrame, name: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows whose vectors have a cosine of at least ``SIMILAR`` are linked;
    ``n_links`` counts a row's links, ``component_id`` is the smallest ID that
    links lead to, and ``kept`` marks the row that has it.  Equal vectors are
    compared as one, so copies cost nothing.  About one in a thousand pairs
    right at the threshold is missed, and closer ones far more rarely.

    Null, empty and zero vectors, those with null or non-finite components and
    those of another length than most have no links, nor do rows without an
    ID.  Rows that repeat an ID count as rows of their own, with one component.
    """
    # Two hashes tell vectors apart; one with a negative zero is another vector, at cosine 1.
    key = [F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2")]
    element = vectors.schema[name].dataType.simpleString()
    distinct = usable(vectors, name).groupBy(*key).agg(
        F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies"), F.first("vector").cast(element).alias("vector")
    )
    distinct = cut(distinct)
    first = distinct.select(F.size("vector").alias("width")).first()
    filters = plan_filters(distinct.count(), first.width if first else 0)
    found = cut(_links(cut(_with_caps(distinct.select("id", "copies", "vector"), filters))))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.select("k1", "k2", "id", "copies").join(links, "id", "left")
    classes = classes.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("k1").alias("_k1"),
        F.col("k2").alias("_k2"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("root"),
    )
    # Vectors that take no part find no class.
    rows = vectors.select("vec_id", F.col(name).cast("array<double>").alias("vector")).select("vec_id", *key)
    known = F.col("vec_id").isNotNull() & (F.col("k1") == F.col("_k1")) & (F.col("k2") == F.col("_k2"))
    component = F.coalesce("root", F.col("vec_id").cast("long"))
    return rows.join(classes, known, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_copies(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate class of every embedding."""
    return embedding_classes(table(spark, location, "embeddings"))
