"""Near-duplicate detection with DartMinHash signatures.

A text is the multiset of its five-word shingles.  Darts are thrown at every
shingle's weight region: a dart has a rank and a coordinate, and for each
coordinate the dart of lowest rank is kept.  Two texts agree on a coordinate
with the probability of their weighted Jaccard similarity.  A text needs only
the darts of low rank, about ``k log k`` of them however long it is.

Bands of the signature bring similar texts together.  Each text is first
compared with a few others in its bands, on the texts' own shingles, and
linked texts form a class.  That settles nearly all bands.  In those that
still hold several classes, every two texts of different classes are then
compared, block by block, so that no link between classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.base import cut, slices, table, texts

SHINGLE = 5
SIMILAR = 0.8
#: 30 bands of 5 coordinates miss a pair at the threshold once in 150,000 times.
BANDS, BAND_ROWS = 30, 5
COORDINATES = BANDS * BAND_ROWS
#: Each text is first compared with this many neighbours in a band, and with the band's first text.
NEIGHBOURS = 3
#: Texts and bytes in a block of a band whose texts are compared one by one.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 32 << 20
#: Rows that are sorted together to find neighbours.
SORTED_ROWS = 100_000
#: Texts at the threshold agree on 120 of the 150 coordinates on average, and on fewer than this 6 times in a billion.
AGREED = 90
_CACHED_WORDS = 300_000
_BLOCK = ["band", "key", "block", "pack"]
_M1, _M2, _M3 = (np.uint64(m) for m in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < _CACHED_WORDS:
            self[word] = found
        return found


def shingles(text: bytes, hashes: dict) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their counts; a text of under five words is one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(h))):
        total = (total + h[i : i + n]) * _M3
    return np.unique(mix(total), return_counts=True)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], k: int = COORDINATES) -> np.ndarray:
    """DartMinHash signature of each weighted set; all 0 for an empty one.

    Unit ``m`` of a shingle's weight has its own endless sequence of darts, at
    exponential distances in rank, each on a random coordinate.  A text of
    total weight ``W`` takes the darts up to rank ``(log k + 5) / (k W)``
    times k, so a coordinate rarely stays empty; such texts throw further.
    """
    out = np.zeros((len(sets), k), np.uint64)
    left, reach = np.array([i for i, (h, _) in enumerate(sets) if len(h)], np.int64), np.log(k) + 5
    while len(left):
        unit = [np.repeat(sets[i][0], sets[i][1]) for i in left]
        nth = [np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c) for c in (sets[i][1] for i in left)]
        sizes = np.array([len(u) for u in unit])
        seed = mix(np.concatenate(unit) + np.concatenate(nth).astype(np.uint64) * _M3)
        row = np.repeat(np.arange(len(left)), sizes)
        limit = np.repeat(reach * k / sizes, sizes)
        rank, best = np.zeros(len(seed)), np.full(len(left) * k, np.iinfo(np.uint64).max)
        throw = 0
        while len(seed):
            throw += 1
            dart = mix(seed + np.uint64(throw * int(_M3) % (1 << 64)))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            near = rank <= limit
            seed, row, limit, rank, dart = seed[near], row[near], limit[near], rank[near], mix(dart[near])
            place = row * k + (dart % np.uint64(k)).astype(np.int64)
            order = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, place, order | (dart >> np.uint64(32)))
        best = best.reshape(-1, k)
        full = (best != np.iinfo(np.uint64).max).all(1)
        out[left[full]] = best[full]
        left, reach = left[~full], reach * 2
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _Hashes()
    for batch in slices(batches, most=2 << 20):
        found = signatures([shingles(t, hashes) for t in texts(batch)])
        keys = np.zeros((len(found), BANDS), np.uint64)
        for i in range(BAND_ROWS):
            keys = mix(keys * _M3 + found[:, i::BAND_ROWS])
        flat = pa.array(keys.view(np.int64).ravel())
        bands = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * BANDS, flat)
        sketches = pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary())
        sizes = pa.array([len(t) for t in texts(batch)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), bands, sketches, sizes], ["text_id", "bands", "sketch", "bytes"])


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return both / max(a[1].sum() + b[1].sum() - both, 1)


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarity of the texts ``a_text`` and ``b_text`` of each pair."""
    hashes = _Hashes()
    for batch in slices(batches, "a_text", 2 << 20):
        found, last, ours = [], None, None
        for a, b in zip(texts(batch, "a_text"), texts(batch, "b_text")):
            if a != last:
                last, ours = a, shingles(a, hashes)
            found.append(similarity(ours, shingles(b, hashes)))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "similarity"])


def components(links: DataFrame) -> DataFrame:
    """Connected components of (a, b): each node with the smallest node of its component.

    Alternates two steps until nothing changes: larger neighbours move to a
    node's smallest neighbour, then smaller ones do.  Links only get fewer, and
    the rounds grow with the logarithm of the longest chain.
    """
    links = cut(links.select("a", "b").filter("a <> b").distinct())
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.filter("a <> b").distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        links = cut(moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _crowds(signed: DataFrame) -> DataFrame:
    """Texts that share a band: (text_id, bytes, band, key, near, n, first)."""
    rows = signed.select("text_id", "bytes", F.posexplode("bands").alias("band", "key"), "bands")
    rows = rows.withColumn("near", F.element_at("bands", F.col("band") % (BANDS - 1) + 2)).drop("bands")
    shared = rows.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("text_id").alias("first")).filter("n > 1")
    return rows.join(shared, ["band", "key"])


def _candidates(crowds: DataFrame) -> DataFrame:
    """Pairs to check first: within a band, each text with its neighbours and with the first text."""
    part = F.pmod("near", F.ceil(F.col("n") / SORTED_ROWS))
    # Sorting by another band puts texts with two bands in common side by side.
    order = Window.partitionBy("band", "key", "part").orderBy("near", "text_id")
    others = F.array("first", *[F.lag("text_id", i).over(order) for i in range(1, NEIGHBOURS + 1)])
    rows = crowds.withColumn("part", part).withColumn("others", others)
    pairs = rows.select("text_id", F.explode(F.array_distinct("others")).alias("other"))
    pairs = pairs.filter("other is not null and other <> text_id")
    return pairs.select(F.least("text_id", "other").alias("a"), F.greatest("text_id", "other").alias("b")).distinct()


def _checked(pairs: DataFrame, keyed: DataFrame) -> DataFrame:
    """The pairs whose texts are similar."""
    wanted = pairs.select("a").unionAll(pairs.select("b")).distinct().withColumnRenamed("a", "text_id")
    bodies = _bodies(keyed, wanted)
    left = bodies.select(F.col("text_id").alias("a"), F.col("text").alias("a_text"))
    right = bodies.select(F.col("text_id").alias("b"), F.col("text").alias("b_text"))
    rows = pairs.join(left, "a").join(right, "b").select("a", "b", "a_text", "b_text")
    return rows.mapInArrow(_overlaps, "a long, b long, similarity double").filter(F.col("similarity") >= SIMILAR).select("a", "b")


def _bodies(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each wanted text once."""
    return keyed.join(wanted, "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text"))


def _likely(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of a sought text and of those in the block that may be similar to it.

    Leaves out pairs of one class, pairs that an earlier band has in common
    (they are compared there) and the second of the two ways to see a pair.
    """
    band = int(rows["band"].iloc[0]) if len(rows) else 0
    sought, ids, roots = (rows[c].to_numpy() for c in ("sought", "text_id", "root"))
    held = np.flatnonzero(~sought)
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), COORDINATES)
    # A sketch has one byte of each coordinate, too little to tell whether a band is shared.
    keys = np.concatenate([np.zeros(0, np.int64), *rows["earlier"]]).reshape(len(rows), band)
    theirs, main = sketches[held], rows["main"].to_numpy()[held]
    for i in np.flatnonzero(sought):
        alike = (theirs == sketches[i]).sum(1) >= AGREED
        near = np.flatnonzero(alike & (roots[held] != roots[i]) & (main | (ids[held] > ids[i])))
        earlier = (keys[held[near]] == keys[i]).any(1)
        if not earlier.all():
            yield i, held[near[~earlier]]


def _involved(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of a block that take part in any likely pair."""
    chosen = np.zeros(len(rows), bool)
    for i, others in _likely(rows):
        chosen[i] = chosen[others] = True
    return rows[chosen]


def _joined(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the classes of a block; one is enough for two classes."""
    hashes, known, links = _Hashes(), {}, []
    ids, bodies, roots = rows["text_id"].to_numpy(), rows["text"].to_numpy(), rows["root"].to_numpy().copy()

    def of(i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in known:
            known[i] = shingles(bodies[i].encode(), hashes)
        return known[i]

    for i, others in _likely(rows):
        for j in others:
            if roots[i] != roots[j] and similarity(of(i), of(j)) >= SIMILAR:
                links.append((ids[i], ids[j]))
                roots[roots == roots[j]] = roots[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _with_text_column(rows: DataFrame, column: DataFrame) -> DataFrame:
    """Add a column of each text to all of its rows, which are joined as one and then taken apart."""
    others = [c for c in rows.columns if c != "text_id"]
    nested = rows.groupBy("text_id").agg(F.collect_list(F.struct(*others)).alias("_rows"))
    joined = nested.join(column, "text_id").withColumn("_row", F.explode("_rows"))
    return joined.drop("_rows").select("_row.*", *column.columns)


def _links_between_classes(crowds: DataFrame, signed: DataFrame, roots: DataFrame, keyed: DataFrame) -> DataFrame:
    """Links that the first comparison missed, from bands that hold several classes.

    In such a band, all texts outside its largest class are sought among all
    of its texts.  Both are cut into blocks, and a task compares two blocks.
    Texts are only sent to tasks where their signatures show a likely pair.
    """
    # Smaller crowds have been compared in full.
    rows = crowds.filter(F.col("n") > NEIGHBOURS + 1).select("text_id", "band", "key", "bytes")
    rows = rows.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
    rows = rows.withColumn("root", F.coalesce("root", "text_id"))
    classes = rows.groupBy("band", "key", "root").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    largest = F.max(F.struct("n", "bytes", "root"))
    several = classes.groupBy("band", "key").agg(
        F.sum("n").alias("n"), F.sum("bytes").alias("size"), largest.alias("most"), F.count("*").alias("classes")
    )

    def blocks(n: Column, size: Column) -> Column:
        return F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES), F.lit(1)).cast("int")

    several = several.filter("classes > 1").select(
        "band",
        "key",
        F.col("most.root").alias("_main"),
        blocks(F.col("n"), F.col("size")).alias("_blocks"),
        blocks(F.col("n") - F.col("most.n"), F.col("size") - F.col("most.bytes")).alias("_packs"),
    )
    rows = rows.drop("bytes").join(several, ["band", "key"]).withColumn("main", F.col("root") == F.col("_main"))
    rows = _with_text_column(rows, signed.select("text_id", "sketch", "bands"))
    rows = rows.withColumn("earlier", F.slice("bands", F.lit(1), F.col("band"))).drop("bands")

    def spread(own: str, other: str, chosen: DataFrame, sought: bool) -> DataFrame:
        """Each row once for every block that it meets."""
        met = F.explode(F.sequence(F.lit(0), F.col(f"_{other}s") - 1)).alias(other)
        chosen = chosen.withColumn(own, F.pmod("text_id", F.col(f"_{own}s")).cast("int")).select("*", met)
        return chosen.select(*_BLOCK, "text_id", "root", "main", "sketch", "earlier", F.lit(sought).alias("sought"))

    met = spread("block", "pack", rows, False).unionAll(spread("pack", "block", rows.filter("not main"), True))
    involved = cut(met.groupBy(*_BLOCK).applyInPandas(_involved, met.schema))
    bodies = _bodies(keyed, involved.select("text_id").distinct())
    return _with_text_column(involved, bodies).groupBy(*_BLOCK).applyInPandas(_joined, "a long, b long")


def _text_id() -> Column:
    """One number for equal texts; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return F.xxhash64(F.md5(text.cast("binary")), F.octet_length(text))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, copies): the class of every document.

    Equal texts are one text; texts with a weighted Jaccard similarity of at
    least ``SIMILAR`` are linked, and a class is what links connect.
    ``class_id`` is the smallest ID in it, ``copies`` its number of documents.
    Null, empty and blank texts have no shingles: equal ones are copies, and
    null counts as empty.  A null ID keeps a row of its own.
    """
    rooted = _rooted(docs)
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    return rooted.join(classes, "root").select("doc_id", "class_id", "copies")


def _rooted(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, root) of every row; the rows of a class have one root."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", _text_id())
    owners = keyed.select("doc_id", "text_id")
    signed = keyed.select("text_id", "text").mapInArrow(_sign, "text_id long, bands array<long>, sketch binary, bytes long")
    signed = cut(signed.groupBy("text_id").agg(*[F.first(c).alias(c) for c in ("bands", "sketch", "bytes")]))
    crowds = cut(_crowds(signed.filter("bands[0] <> 0")))  # 0 marks a text without words
    roots = components(_checked(cut(_candidates(crowds)), keyed))
    more = cut(_links_between_classes(crowds, signed, roots, keyed))
    if not more.isEmpty():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(more))
    roots = roots.withColumnRenamed("node", "text_id")
    return owners.join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The documents with one row of each class, that with the smallest ID.

    Rows are told apart by ID and text, so an ID that stands for two texts can
    keep one and lose the other.  Of rows that repeat both, any one stays.  A
    row with a null ID stays if its class has no other ID.
    """
    rows = _rooted(docs).groupBy("root", "doc_id", "text_id").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id", "n")).alias("kept")
    kept = rows.groupBy("root").agg(first)
    kept = cut(kept.select(F.col("kept.doc_id").alias("_id"), F.col("kept.text_id").alias("_kept"), F.col("kept.n").alias("_n")))
    keyed = docs.withColumn("_text", _text_id())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_kept"))
    repeated = kept.filter("_n > 1")
    if repeated.isEmpty():
        return keyed.join(kept, same, "left_semi").drop("_text")
    once = keyed.join(kept.filter("_n = 1"), same, "left_semi")
    return once.unionAll(keyed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_text"])).drop("_text")


def document_classes(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(table(spark, location, "documents"))
