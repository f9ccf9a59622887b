"""Language-model scoring with a hidden Markov model over word classes.

Hidden states emit word classes, and a class emits its words by their counts:
p(word | state) = p(class | state) * p(word | class).  A word's class comes
from its spelling, so every word has one, and states learn languages and kinds
of text.  Baum-Welch counts are gathered in all partitions over the whole
training fold and summed by Spark, again and again until the texts get no
likelier; the scaled forward recursion then gives the exact likelihood of each
text.

Texts are cut into blocks.  A block stores its distinct words once and its
texts as numbers of these words, so the corpus-wide word counts reach the
texts by one row for each distinct word of a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.base import fold, scratch, slices, table, texts

FOLDS, HELD_OUT = 10, 0
STATES = 8
CLASSES = 4096
#: States start out from about so many texts, drawn by hash.
DRAWN = 400
#: They are dealt to the states that they suit best, so many times from each of several beginnings.
SETTLED, BEGINNINGS = 8, 12
#: The corpus is dealt into so many parts, and the model learns from each before it reads the next.
PARTS = 8
#: Training ends when reading all texts again raises the log10 probability of a word by less.
GAIN = 0.003
BLOCK_BYTES = 12 << 20
ALPHA = 0.1
#: Training reads long texts in pieces of so many words.  The recursion also runs over some words
#: before and after a piece, by which time it has forgotten where it began.
PIECE, AROUND = 1024, 64
END = b"\n"  # no word holds white space, so this can stand for the end of a text
_BLOCK = "block long, ids array<long>, held array<boolean>, lengths array<int>, words array<binary>, counts array<int>, classes binary, tokens binary"


def word_class(word: bytes) -> int:
    """Short words have a class of their own (but for collisions), longer ones share it by their ending."""
    if word == END:
        return 0
    return 1 + crc32(word if len(word) <= 4 else b"~" + word[-3:]) % (CLASSES - 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
        ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int32())), ("classes", pa.binary()), ("tokens", pa.binary()),
    ])
    partition, number = TaskContext.get().partitionId(), 0
    for batch in slices(batches, most=BLOCK_BYTES):
        index: dict[bytes, int] = {}
        runs = []
        for text in texts(batch):
            words = text.lower().split()
            words.append(END)
            runs.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.int32, len(words)))
        held = batch.column("held").to_numpy(zero_copy_only=False).astype(bool)
        learnt = [r for r, h in zip(runs, held) if not h]
        counts = np.bincount(np.concatenate(learnt), minlength=len(index)) if learnt else np.zeros(len(index), np.int64)
        classes = np.fromiter(map(word_class, index), np.uint16, len(index))
        yield pa.RecordBatch.from_pylist([{
            "block": (partition << 32) + number, "ids": batch.column("doc_id").to_pylist(), "held": held.tolist(),
            "lengths": [len(r) for r in runs], "words": list(index), "counts": counts.astype(np.int32),
            "classes": classes.tobytes(), "tokens": pa.compress(np.concatenate(runs).tobytes(), "zstd", asbytes=True),
        }], schema)
        number += 1


def _normalise(counts: np.ndarray, floor: float) -> np.ndarray:
    counts = counts + floor
    return counts / counts.sum(-1, keepdims=True)


class HiddenMarkovModel:
    """``start`` (K), ``move`` (K, K) and ``emit`` (K, CLASSES)."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        k = STATES
        return cls(
            _normalise(counts[:k], 0.1),
            _normalise(counts[k : k + k * k].reshape(k, k), 0.1),
            _normalise(counts[k + k * k : -2].reshape(k, CLASSES), 0.01),
        )

    def expected_counts(self, seen: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of class sequences laid end to end: starts, moves and emissions,
        then the log10 probability of all sequences and their number of words."""
        pieces = -(-lengths // PIECE)
        text = np.repeat(np.arange(len(lengths)), pieces)
        low = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
        high = np.minimum(low + PIECE, lengths[text])
        begin, end = np.maximum(low - AROUND, 0), np.minimum(high + AROUND, lengths[text])
        order = np.argsort(begin - end, kind="stable")  # the longest first, so that those still going on come first
        low, high, begin, end, text = (x[order] for x in (low, high, begin, end, text))
        at = (np.cumsum(lengths) - lengths)[text] + begin
        low, high, sizes = low - begin, high - begin, end - begin
        going = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        until = np.cumsum([0, *going])

        emit, move = self.emit.T.astype(np.float32), self.move.astype(np.float32)
        now = np.where(begin[:, None] == 0, self.start, np.linalg.matrix_power(self.move, 64).mean(0)).astype(np.float32)
        share = np.empty((until[-1], STATES), np.float32)
        scale = np.empty((until[-1], 1), np.float32)
        classes, own = np.empty(until[-1], np.int64), np.empty(until[-1], bool)
        for t, n in enumerate(going):
            here = slice(until[t], until[t + 1])
            classes[here] = seen[at[:n] + t]
            own[here] = (low[:n] <= t) & (t < high[:n])
            now = (now if t == 0 else now[:n] @ move) * emit[classes[here]]
            scale[here] = now.sum(1, keepdims=True)
            share[here] = now = now / scale[here]
        moved, back = np.zeros((STATES, STATES)), np.ones((len(at), STATES), np.float32)
        after = 0
        for t in range(len(going) - 1, -1, -1):
            here, n = share[until[t] : until[t + 1]], going[t]
            if after:
                onward = back[:after] * emit[classes[next_]] / scale[next_]
                moved += here[:after].T @ (onward * own[next_, None])
                back[:after] = onward @ move.T
            here *= back[:n]
            after, next_ = n, slice(until[t], until[t + 1])
        share *= own[:, None]
        emitted = [np.bincount(classes, share[:, k], CLASSES) for k in range(STATES)]
        starts = share[: until[1] if len(going) else 0][begin == 0].sum(0)
        facts = [np.log10(scale[own], dtype=np.float64).sum(), own.sum()]
        return np.concatenate([starts, (moved * self.move).ravel(), *emitted, facts])

    def log10_likelihood(self, seen: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Exact log-probability of each whole class sequence, by the scaled forward recursion."""
        order = np.argsort(-lengths, kind="stable")
        first, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        emit, now, total = self.emit.T.copy(), np.tile(self.start, (len(lengths), 1)), np.zeros(len(lengths))
        active = len(lengths)
        for t in range(sizes[0] if len(sizes) else 0):
            while sizes[active - 1] <= t:
                active -= 1
            now = (now[:active] if t == 0 else now[:active] @ self.move) * emit[seen[first[:active] + t]]
            scale = now.sum(1)
            total[:active] += np.log10(scale)
            now /= scale[:, None]
        out = np.empty(len(lengths))
        out[order] = total
        return out


def _words(tokens: bytes, lengths: np.ndarray) -> np.ndarray:
    """A block's texts, end to end, as numbers of its distinct words."""
    return np.frombuffer(pa.decompress(tokens, 4 * int(lengths.sum()), "zstd"), np.int32)


def _sequences(classes: bytes, tokens: bytes, lengths: np.ndarray) -> np.ndarray:
    return np.frombuffer(classes, np.uint16).astype(np.int64)[_words(tokens, lengths)]


def _learnt(seen: np.ndarray, lengths: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seen[np.repeat(~held, lengths)], lengths[~held]


def _drawn(blocks: DataFrame) -> np.ndarray:
    """Class counts of training texts that are drawn by hash from all blocks, a row each."""
    share = DRAWN / max(blocks.agg(F.sum(F.size("lengths"))).first()[0] or 0, 1)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"])
                chosen = np.array([crc32(f"{row['block']}/{i}".encode()) < share * 2**32 for i in range(len(lengths))])
                seen, lengths = _learnt(_sequences(row["classes"], row["tokens"], lengths), lengths, np.array(row["held"]) | ~chosen)
                texts = np.split(seen, np.cumsum(lengths)[:-1]) if len(lengths) else []
                counts = [np.bincount(text, minlength=CLASSES).astype(np.int32).tobytes() for text in texts]
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary())], ["counts"])

    rows = blocks.select("block", "held", "lengths", "classes", "tokens").mapInArrow(draw, "counts binary").collect()
    return np.array([np.frombuffer(r.counts, np.int32) for r in rows]).reshape(-1, CLASSES)


def _start(blocks: DataFrame) -> HiddenMarkovModel:
    """States that tell the drawn texts apart.

    Each takes on the words of the texts that it suits best, beginning with one
    text.  Of several such beginnings, that which makes the texts likeliest is kept.
    """
    move = _normalise(np.eye(STATES) * 50 + 1, 0)
    flat = np.full(STATES, 1 / STATES)
    counts = _drawn(blocks)
    if not len(counts):
        return HiddenMarkovModel(flat, move, np.full((STATES, CLASSES), 1 / CLASSES))
    common = counts.sum(0) / counts.sum()
    roots = np.sqrt(counts / counts.sum(1, keepdims=True))
    rng, found = np.random.default_rng(3), []
    for _ in range(BEGINNINGS):
        chosen = [int(rng.integers(len(counts)))]
        while len(chosen) < STATES:  # texts unlike those chosen before are likelier to be next
            apart = np.maximum(1 - (roots @ roots[chosen].T).max(1), 1e-9) ** 2 * np.minimum(counts.sum(1), 50)
            chosen.append(int(rng.choice(len(counts), p=apart / apart.sum())))
        emit = counts[chosen]
        for _ in range(SETTLED):
            emit = _normalise(_normalise(emit, 1e-9) + 0.2 * common, 1e-9)
            suits = counts @ np.log(emit).T
            groups = suits.argmax(1)
            emit = np.stack([counts[groups == k].sum(0) for k in range(STATES)])
        found.append((suits.max(1).sum(), len(found), emit))
    return HiddenMarkovModel(flat, move, _normalise(_normalise(max(found)[2], 1e-9) + 0.2 * common, 1e-6))


def _counted(blocks: DataFrame, model: HiddenMarkovModel) -> np.ndarray | None:
    """Baum-Welch counts over all training texts of the blocks."""
    shared = blocks.sparkSession.sparkContext.broadcast((model.start, model.move, model.emit))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = HiddenMarkovModel(*shared.value), 0.0
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"])
                seen = _sequences(row["classes"], row["tokens"], lengths)
                total = total + current.expected_counts(*_learnt(seen, lengths, np.array(row["held"], bool)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    counted = blocks.select("held", "lengths", "classes", "tokens").mapInArrow(count, "at long, value double")
    summed = counted.groupBy("at").agg(F.sum("value").alias("value")).toPandas()  # as many rows as parameters
    return summed.sort_values("at")["value"].to_numpy() if len(summed) else None


def train(blocks: DataFrame) -> HiddenMarkovModel:
    """Baum-Welch over all training texts, until they get hardly likelier.

    The model is renewed after each part of the corpus, from the latest counts
    of every part, so it learns several times while all texts are read once.
    """
    model, parts, before = _start(blocks), {}, -np.inf
    while True:
        for part in range(PARTS):
            found = _counted(blocks.filter(F.col("part") == part), model)
            if found is not None and found[-1]:
                parts[part] = found
                model = HiddenMarkovModel.from_counts(sum(parts.values()))
        if not parts:
            return model
        *_, likelihood, words = sum(parts.values())
        if likelihood / words - before < GAIN:
            return model
        before = likelihood / words


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model and under word counts alone.

    Gives doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  Words are lower-cased in A-Z only; each text ends with an end
    token.  Null and empty texts are that token alone.  Words unknown to the
    training fold share the probability of one unseen word.  Repeated rows are
    scored alike, and a null ID belongs to the fold of an empty one.
    """
    spark = docs.sparkSession
    path = f"{scratch(spark, 'language_model')}/blocks"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (fold("doc_id", FOLDS) == HELD_OUT).alias("held"))
    rows = rows.mapInArrow(_blocks, _BLOCK).withColumn("part", F.pmod(F.xxhash64("block"), F.lit(PARTS)).cast("int"))
    rows.write.option("compression", "zstd").partitionBy("part").parquet(path)
    # Blocks are large rows: few of them go to Python at a time.
    blocks = spark.read.schema(f"{_BLOCK}, part int").parquet(path)
    model = train(blocks)

    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
    words = words.select("block", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = words.groupBy("word").agg(F.sum("n").alias("count"))
    known = words.select("block", "at", "word").join(counts.filter("count > 0"), "word")
    known = known.groupBy("block").agg(F.collect_list(F.struct("at", "count")).alias("known"))
    mass = _class_mass(spark, blocks, counts)
    shared = spark.sparkContext.broadcast((model.start, model.move, model.emit, mass))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, move, emit, (tokens, types) = shared.value
        hmm, total = HiddenMarkovModel(start, move, emit), tokens.sum()
        base_mass = np.log10(total + ALPHA * (types.sum() + 1))
        class_mass = np.log10(tokens + ALPHA * (types + 1))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                lengths = np.array(row["lengths"].values, np.int64)
                words = _words(row["tokens"].as_py(), lengths)
                seen = _sequences(row["classes"].as_py(), row["tokens"].as_py(), lengths)
                count = np.zeros(len(row["classes"].as_py()) // 2)
                if row["known"].is_valid:
                    found = row["known"].values
                    count[found.field("at").to_numpy()] = found.field("count").to_numpy()
                first = np.cumsum(lengths) - lengths
                own = np.add.reduceat(np.log10(count + ALPHA)[words], first)
                yield pa.RecordBatch.from_arrays(
                    [
                        row["ids"].values,
                        row["held"].values,
                        pa.array(lengths),
                        pa.array(np.add.reduceat((count > 0)[words].astype(np.int64), first)),
                        pa.array(np.full(len(lengths), int(total))),
                        pa.array(own - lengths * base_mass),
                        pa.array(own - np.add.reduceat(class_mass[seen], first) + hmm.log10_likelihood(seen, lengths)),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    joined = blocks.select("block", "ids", "held", "lengths", "classes", "tokens").join(known, "block", "left").drop("block")
    return joined.mapInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def _class_mass(spark: SparkSession, blocks: DataFrame, counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Training tokens and distinct training words of each class."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, types = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        for batch in batches:
            classes = np.fromiter((word_class(w) for w in batch.column("word").to_pylist()), np.int64, batch.num_rows)
            np.add.at(tokens, classes, batch.column("count").to_numpy())
            np.add.at(types, classes, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(tokens), pa.array(types)], ["c", "tokens", "types"])

    found = counts.filter("count > 0").mapInArrow(classify, "c long, tokens long, types long")
    found = found.groupBy("c").agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).toPandas()
    tokens, types = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[found["c"]], types[found["c"]] = found["tokens"], found["types"]
    return tokens, types


def document_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """Language-model score of every document of the corpus."""
    return score_texts(table(spark, location, "documents"))
