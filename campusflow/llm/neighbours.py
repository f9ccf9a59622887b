"""Nearest neighbours along shifted space-filling curves.

Every vector is projected to a few dimensions, several times with different
directions and shifts, and each projection is put in Hilbert order.  Vectors
that are close in space are mostly close on one of the curves, so the windows
around a query on all curves give good candidates, and the distance of its
tenth best.  Runs of one curve are then compact blocks, and so are packs of
queries that follow each other on it: vectors are only sent to packs whose
queries may reach into their block, and searched there, which makes the result
exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from campusflow.llm.base import cut, table, with_prefix_sums

CURVES = 6
DIMENSIONS, BITS = 5, 10
#: Vectors in a run of a curve; a query looks at its own run and the two beside it.
RUN = 64
#: Queries that are searched together.
PACK = 1024
#: Larger query sets are joined by shuffle in place of broadcast.
BROADCAST_BYTES = 64 << 20


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates (n, dimensions).

    Rotations and reflections are undone from the highest bit down; the Gray
    code of the interleaved bits is then the position.
    """
    x = cells.astype(np.int64).T.copy()
    high = 1 << (bits - 1)
    q = high
    while q > 1:
        low = q - 1
        for axis in x:
            turned = (axis & q) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    q = high
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of doubles as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def usable(vectors: DataFrame, name: str) -> DataFrame:
    """(vec_id, vector): vectors that take part, in double precision.

    Null, empty and zero vectors and those with null or non-finite components
    don't, nor do those of another length than most.
    """
    wide = vectors.select("vec_id", F.col(name).cast("array<double>").alias("vector")).filter("vec_id is not null")

    def finite(v: Column) -> Column:
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))

    wide = wide.filter(F.forall("vector", finite) & F.exists("vector", lambda v: v != 0))
    length = wide.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return wide.filter(F.size("vector") == (length.n if length else 0))


def _with_keys(vectors: DataFrame) -> DataFrame:
    """Add ``keys``: the vector's position on each curve."""
    facts = vectors.select(F.posexplode("vector").alias("at", "v")).groupBy("at")
    facts = facts.agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("spread")).orderBy("at").toPandas()  # a row per dimension
    mean, spread = facts["mean"].to_numpy(), float(np.sqrt(np.square(facts["spread"]).mean()) or 1) if len(facts) else 1.0

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(11)
        ways = []
        for _ in range(CURVES):
            directions = np.linalg.qr(rng.normal(size=(len(mean), len(mean))))[0][:, :DIMENSIONS]
            ways.append((directions, rng.uniform(0, 0.25, directions.shape[1])))
        for batch in batches:
            if batch.num_rows:
                x = (_matrix(batch.column("vector")) - mean) / spread
                found = []
                for directions, shift in ways:
                    place = 0.75 / (1 + np.exp(-1.7 * (x @ directions))) + shift  # within the unit cube
                    found.append(hilbert_keys(np.minimum(place * (1 << BITS), (1 << BITS) - 1)))
                flat = pa.array(np.stack(found, 1).ravel())
                lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * CURVES, flat)
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])

    ids = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(keys, f"vec_id {ids}, vector array<double>, keys array<long>")


def _distance(a: str, b: str) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _with_ball(groups: DataFrame, vectors: str, reach: str | None = None) -> DataFrame:
    """Add the ``centre`` of each group of vectors and the ``radius`` that holds them, or all that they reach."""

    def balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres, radii = [], []
            for row in range(batch.num_rows):
                x = _matrix(batch.column(vectors)[row].values)
                centres.append(x.mean(0))
                far = np.sqrt(np.square(x - centres[-1]).sum(1))
                radii.append((far + batch.column(reach)[row].values.to_numpy() if reach else far).max())
            added = [pa.array(centres, pa.list_(pa.float64())), pa.array(radii, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "centre", "radius"])

    schema = StructType(list(groups.schema)).add("centre", ArrayType(DoubleType())).add("radius", DoubleType())
    return groups.mapInArrow(balls, schema)


def _meetings(blocks: DataFrame, packed: DataFrame, packs: int) -> DataFrame:
    """(run, pack): the blocks that queries of a pack may reach into.  Only balls are compared."""
    every_pack = F.sequence(F.lit(0).cast("long"), F.lit(packs - 1).cast("long"))
    ours = blocks.select("run", "centre", "radius", F.explode(every_pack).alias("pack"))
    theirs = packed.select("pack", F.col("centre").alias("_centre"), F.col("radius").alias("_radius"))
    near = _distance("centre", "_centre") <= (F.col("radius") + F.col("_radius")) * (1 + 1e-9)
    return ours.join(theirs, "pack").filter(near).select("run", "pack")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search one block of vectors for one pack of queries, given how far each must look."""
    for batch in batches:
        for row in range(batch.num_rows):
            pick = lambda name, row=row, batch=batch: batch.column(name)[row].values
            ids, x = pick("ids").to_numpy(), _matrix(pick("vectors"))
            query_ids, q, reach = pick("query_ids").to_numpy(), _matrix(pick("queries")), pick("reach").to_numpy()
            centre = x.mean(0)
            radius = np.sqrt(np.square(x - centre).sum(1).max())
            near = np.flatnonzero(np.sqrt(np.square(q - centre).sum(1)) - radius <= reach * (1 + 1e-9))
            if not len(near):
                continue
            q, query_ids, reach = q[near], query_ids[near], reach[near]
            square = np.square(q).sum(1)[:, None] + np.square(x).sum(1)[None] - 2 * q @ x.T
            slack = 1e-9 * (np.square(q).sum(1)[:, None] + np.square(x).sum(1)[None])
            i, j = np.nonzero((square <= np.square(reach)[:, None] + slack) & (query_ids[:, None] != ids[None]))
            score = np.sqrt(np.square(q[i] - x[j]).sum(1))
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[i]), pa.array(ids[j]), pa.array(score)], ["query_id", "vec_id", "score"])


def window_candidates(placed: DataFrame, keyed: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The best ``k`` of each query among its windows on all curves."""
    runs = placed.withColumn("run", F.floor(F.col("row") / RUN))
    queries = runs.filter(is_query).select(F.col("vec_id").alias("query_id"), "curve", F.col("run").alias("_r"))
    wanted = queries.select("query_id", "curve", F.explode(F.array(F.col("_r") - 1, F.col("_r"), F.col("_r") + 1)).alias("run"))
    pairs = wanted.join(runs, ["curve", "run"]).filter("query_id <> vec_id").select("query_id", "vec_id").distinct()
    vectors = keyed.select("vec_id", "vector")
    queried = keyed.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    scored = pairs.join(vectors, "vec_id").join(queried, "query_id")
    return _best(scored.select("query_id", "vec_id", _distance("query", "vector").alias("score")), k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, name: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query: (query_id, rank, vec_id, score).

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller ID.  A query never finds its own ID; with fewer than ``k`` other
    vectors it gets them all.  See :func:`usable` for vectors that take no
    part.  IDs are expected to be unique.
    """
    keyed = cut(_with_keys(usable(vectors, name)))
    places = keyed.select("vec_id", F.posexplode("keys").alias("curve", "key"), F.lit(1).alias("one"))
    placed = cut(with_prefix_sums(places, ["key", "vec_id"], "one", group="curve").select("vec_id", "curve", "row"))
    first = window_candidates(placed, keyed, is_query, k)
    reach = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("score")).otherwise(float("inf")).alias("reach"))

    queried = keyed.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    queried = cut(queried.join(reach, "query_id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf")))))
    n, width = queried.count(), len((queried.first() or [0, [], 0])[1])
    packs = max(1, -(-n // PACK))
    places = placed.filter("curve = 0").select("vec_id", "row")
    order = queried.select("query_id").join(places.withColumnRenamed("vec_id", "query_id"), "query_id")
    order = with_prefix_sums(order.select("query_id", F.col("row").alias("place"), F.lit(1).alias("one")), ["place"], "one")
    packed = queried.join(order.select("query_id", F.floor(F.col("row") / PACK).alias("pack")), "query_id").groupBy("pack").agg(
        F.collect_list(F.struct("query_id", "vector", "reach")).alias("q")  # PACK of them
    )
    packed = packed.select("pack", F.col("q.query_id").alias("query_ids"), F.col("q.vector").alias("queries"), "q.reach")
    packed = cut(_with_ball(packed, "queries", "reach"))
    blocks = keyed.select("vec_id", "vector").join(places, "vec_id").groupBy(F.floor(F.col("row") / (4 * RUN)).alias("run"))
    blocks = blocks.agg(F.collect_list(F.struct("vec_id", "vector")).alias("x"))  # 4 * RUN of them
    blocks = cut(_with_ball(blocks.select("run", F.col("x.vec_id").alias("ids"), F.col("x.vector").alias("vectors")), "vectors"))
    met = blocks.drop("centre", "radius").join(_meetings(blocks, packed, packs), "run")
    packed = packed.drop("centre", "radius")
    searched = met.join(F.broadcast(packed) if n * (width + 2) * 8 <= BROADCAST_BYTES else packed, "pack").drop("pack", "run")
    ids = vectors.schema["vec_id"].dataType.simpleString()
    found = searched.mapInArrow(_search, f"query_id {ids}, vec_id {ids}, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector."""
    return nearest(table(spark, location, "embeddings"), F.col("vec_id") % 100 == 0)
