"""Benchmark decontamination: find documents that hold passages of test items.

A window is ten consecutive words of an item (all its words, if it has
fewer).  Every occurrence of a window covers a whole block of ``m`` words when
the document is cut into blocks of ``m`` from its start and ``2m - 1`` is at
most the window's length.  So only one row in ``m`` words is looked up in the
table of item n-grams, which is broadcast if it is small.  A row takes the
blocks next to it along, and a hit is verified by comparing them with the words
around the item's n-gram.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.base import UPPER, row_key, table

WINDOW = 10
#: Larger tables of item n-grams are joined by shuffle in place of broadcast.
BROADCAST_BYTES = 64 << 20
#: All ASCII but digits and a to z; whatever else there is belongs to words.
_GAP = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
#: A gap between words that isn't just one space already.
_LONG_GAP = rf"[{_GAP}&&[^ ]][{_GAP}]*| [{_GAP}]+"


def normalised(text: Column) -> Column:
    """Lower-case A-Z and put one space between words."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.trim(F.regexp_replace(lower, _LONG_GAP, " "))


def _seeds(items: DataFrame, m: int) -> DataFrame:
    """Each run of ``m`` words of an item with up to ``m`` words on both sides.

    No window is longer than ``2m`` words, so none reaches further.
    """
    at = F.explode(F.sequence(F.lit(1), F.size("words") - (m - 1)))
    rows = items.filter(F.size("words") >= m).select("item_id", "words", "length", at.alias("at"))
    start = F.greatest(F.col("at") - m, F.lit(1))
    return rows.select(
        F.array_join(F.slice("words", F.col("at"), m), " ").alias("seed"),
        "item_id",
        "length",
        F.reverse(F.slice("words", start, F.col("at") - start)).alias("item_left"),
        F.slice("words", F.col("at") + m, m).alias("item_right"),
    )


def _equal_run(ours: Column, theirs: Column, most: int) -> Column:
    """How many leading words two arrays share, up to ``most``."""
    tests = []
    for i in range(most):
        a, b = F.get(ours, F.lit(i)), F.get(theirs, F.lit(i))
        tests.append(F.coalesce(a == b, F.lit(False)))
    run = F.lit(most)
    for i in reversed(range(most)):
        run = F.when(~tests[i], F.lit(i)).otherwise(run)
    return run


def _runs(docs: DataFrame, items: DataFrame, m: int, small: bool) -> DataFrame:
    """A row for each document, and one for each run of item words that holds a window.

    Gives (k1, k2, doc_id, n_words, item_id, start, stop), the last three null
    where a row stands for the document alone.
    """
    block = r"(?:[^ ]++ ){0,%d}[^ ]++" % (m - 1)
    # An empty block in front matches nothing, so one row of each document has no item.
    blocks = F.concat(F.array(F.lit("")), F.regexp_extract_all("words", F.lit(block), 0))
    found = docs.select("k1", "k2", "doc_id", blocks.alias("blocks")).select("*", F.posexplode("blocks").alias("at", "seed"))
    last = F.regexp_count(F.element_at("blocks", -1), F.lit(" ")) + 1
    n_words = F.when(F.size("blocks") > 1, (F.size("blocks") - 2) * m + last).otherwise(0)
    found = found.select(
        "k1",
        "k2",
        "doc_id",
        F.when(F.col("at") == 0, n_words).alias("n_words"),
        "at",
        "seed",
        F.get("blocks", F.col("at") - 1).alias("before"),
        F.get("blocks", F.col("at") + 1).alias("after"),
    )
    seeds = _seeds(items, m).withColumnRenamed("seed", "_seed")
    found = found.join(F.broadcast(seeds) if small else seeds, F.col("seed") == F.col("_seed"), "left")
    found = found.filter(F.col("_seed").isNotNull() | (F.col("at") == 0))
    words = lambda text: F.split(F.coalesce(text, F.lit("")), " ")
    left = _equal_run(F.reverse(words(F.col("before"))), F.col("item_left"), m)
    right = _equal_run(words(F.col("after")), F.col("item_right"), m)
    run = F.when(F.col("at") > 0, F.struct(left.alias("l"), right.alias("r")))
    found = found.select("k1", "k2", "doc_id", "n_words", "item_id", "length", "at", run.alias("run"))
    start, stop = (F.col("at") - 1) * m - F.col("run.l"), F.col("at") * m + F.col("run.r")
    return found.filter((F.col("at") == 0) | (stop - start >= F.col("length"))).select(
        "k1", "k2", "doc_id", "n_words", "item_id", start.alias("start"), stop.alias("stop")
    )


def _hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What lies in windows of test items, for each ID and text, with the number of rows that have both."""
    rows = docs.select(*row_key(), "doc_id", normalised(F.col("text")).alias("words"))
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), normalised(F.col("text")).alias("t")
    )
    items = items.filter("t <> ''").select("item_id", F.split("t", " ").alias("words"), F.octet_length("t").alias("bytes"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    facts = items.agg(F.collect_set("length"), F.sum("bytes"), F.sum(F.size("words"))).first()  # at most WINDOW lengths
    # Each word of an item begins a row with the words around it, which take 24 bytes each beside their text.
    small = ((facts[1] or 0) + 24 * (facts[2] or 0)) * 2 * WINDOW <= BROADCAST_BYTES
    # Items of ten words or more share one block length; shorter ones have their own.
    by_block: dict[int, list[int]] = {}
    for length in sorted(facts[0], reverse=True) or [WINDOW]:
        by_block.setdefault((length + 1) // 2, []).append(length)
    first, *more = [_runs(rows, items.filter(F.col("length").isin(n)), m, small) for m, n in by_block.items()]
    runs = reduce(DataFrame.unionAll, [first, *(part.filter("item_id is not null") for part in more)])
    # Union of the runs: each adds what lies beyond the furthest stop before it.
    earlier = Window.partitionBy("k1", "k2").orderBy(F.asc_nulls_last("start"), "stop").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("stop").over(earlier), F.lit(0))
    new = F.greatest(F.col("stop") - F.greatest(F.col("start"), reached), F.lit(0))
    return runs.withColumn("_new", new).groupBy("k1", "k2").agg(
        F.first("doc_id").alias("doc_id"),
        F.count("n_words").alias("copies"),
        F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum("_new"), F.lit(0)).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("_items"),
        F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "stop")))).alias("spans"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in a window of a test item.

    Adds ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``,
    ``contaminated`` and ``spans`` (runs of word positions hit, as
    [start, stop)) to ``doc_id``.  Null and empty texts have no words and are
    clean; items without words match nothing; a null item ID counts as the
    text "null".  Each row is judged by its own text, also where IDs repeat or
    are null.
    """
    found = _hits(docs, benchmark)
    return found.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those whose text holds a passage of a test item."""
    hits = _hits(docs, benchmark).filter("n_hit > 0").select("k1", "k2")
    return docs.select(*row_key(), "*").join(hits, ["k1", "k2"], "left_anti").select(*docs.columns)


def benchmark_hits(spark: SparkSession, location: str) -> DataFrame:
    """Contamination of every document of the corpus with the benchmark table."""
    return contamination(table(spark, location, "documents"), table(spark, location, "benchmark")).drop("spans")
