"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of about ``BLOCK_WORDS`` words.  Slot ``i`` maps the
golden-ratio point ``frac(i * phi)`` through the sources' cumulative target
shares, so every stretch of the mix is close to the target weights.  The words
that a source gives are cut into as many equal blocks as it has slots, in the
order of its shuffled documents, starting over when the source is used up.
Block ``n`` goes to the source's ``n``-th slot.  A source too small for a slot of
its own shares one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.base import cut, row_key, table, with_prefix_sums

#: Most times that a document may be read.
MAX_EPOCHS = 3
#: Words in a slot, so larger corpora have more slots.
BLOCK_WORDS = 1024
#: Up to so many sources, their targets are sent to every task.
BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = 2654435769  # 2^32 divided by the golden ratio
_TURN = 1 << 32
_CELLS = 4096


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: (source, source_size, weight, target).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3, ...  A
    target stops at ``MAX_EPOCHS`` times the source's size and the excess goes
    to the others by weight.  That is: target = min(cap, level * weight), with
    the one level at which the targets add up to all words.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sources.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    ratio = F.col("source_size") * MAX_EPOCHS / F.col("weight")
    by_ratio = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum(F.col("source_size") * MAX_EPOCHS).over(before), F.lit(0))
    weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("_level", rest / weight).withColumn("_ratio", ratio)
    # The level is set by the first source that its cap doesn't hold back.
    free = F.min(F.when(F.col("_ratio") >= F.col("_level"), F.struct("_ratio", "_level"))).over(whole)["_level"]
    cap = (F.col("source_size") * MAX_EPOCHS).cast("double")
    return levels.withColumn("_free", free).select(
        "source", "source_size", "weight", F.least(cap, F.coalesce(F.col("_free") * F.col("weight"), cap)).alias("target")
    )


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The source of every slot and the slot's rank in it: (source, slot, rank).

    Sources that no point falls to get one slot each beside these.
    """
    spark = targets.sparkSession
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    upto = F.sum("target").over(by_name) / F.sum("target").over(Window.partitionBy())
    shares = targets.filter("target > 0").withColumn("_hi", F.round(upto * _TURN).cast("long"))
    shares = shares.withColumn("_lo", F.lag("_hi", 1, 0).over(by_name))
    # Points meet the shares by cell of the unit interval: an equi-join, then an exact filter.
    width = _TURN // _CELLS
    cells = F.sequence(F.floor(F.col("_lo") / width), F.floor((F.col("_hi") - 1) / width))
    wide = shares.filter("_lo < _hi").select("source", "_lo", "_hi", F.explode(cells).alias("_cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.pmod(F.col("id") * F.lit(_GOLDEN), F.lit(_TURN)).alias("_u"))
    points = points.withColumn("_cell", F.floor(F.col("_u") / width))
    hits = points.join(wide, "_cell").filter("_u >= _lo and _u < _hi").select("source", "slot", F.lit(1).alias("one"))
    ranked = with_prefix_sums(hits, ["slot"], "one", group="source").select("source", "slot", F.col("row").alias("rank"))
    ranked = cut(ranked)
    served = ranked.select(F.col("source").alias("_s")).distinct()
    left = shares.join(served, F.col("source").eqNullSafe(F.col("_s")), "left_anti")
    own = F.pmod(F.xxhash64("source"), F.lit(slots))
    return ranked.unionByName(left.select("source", own.alias("slot"), F.lit(0).cast("long").alias("rank")))


def _with_slots(reads: DataFrame, sources: DataFrame, slots: int) -> DataFrame:
    """Add the slot of each read.

    ``reads`` have a ``source`` and ``begin``, the words that the source has given
    before; ``sources`` have the ``words`` that each gives in all.  A read belongs to
    the block in which it begins.
    """
    plan = cut(schedule(sources.select("source", F.col("words").alias("target")), slots))
    used = plan.groupBy(F.col("source").alias("_s")).agg(F.count("*").alias("_slots"))
    used = used.join(sources.select("source", "words"), F.col("source").eqNullSafe(F.col("_s"))).select("_s", "words", "_slots")
    few = used.count() <= BROADCAST_SOURCES  # else the join is shuffled by source
    rows = reads.join(F.broadcast(used) if few else used, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    block = F.floor(F.col("begin") * F.col("_slots") / F.col("words"))
    plan = plan.select(F.col("source").alias("_s"), "slot", F.col("rank").alias("_r"))
    same = F.col("source").eqNullSafe(F.col("_s")) & (block == F.col("_r"))
    return rows.join(plan, same).drop("_s", "_r", "_slots", "words")


def _slots(words: int) -> int:
    return -(-words // BLOCK_WORDS) or 1


def mix_layout(docs: DataFrame, slots: int | None = None, seed: int = 0) -> DataFrame:
    """How often and where the mix reads each document.

    Adds to ``doc_id``: ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words read, repeats counted), ``first_slot`` (the
    slot in which the document starts; null if it is not read).  Only one
    document of a source is read in part; all others are read whole, up to
    ``MAX_EPOCHS`` times.  Null and empty texts have no words and nothing is
    taken from them; a null source is a source.  The order of a source depends
    on ``seed`` and the IDs alone, so reruns agree.
    """
    return _layout(docs, slots, seed).drop("before", "k1", "k2")


def _layout(docs: DataFrame, slots: int | None, seed: int) -> DataFrame:
    """``mix_layout`` with the row's key and ``before``: the source's words ahead of the document."""
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"))
    words = docs.select(*row_key(), "doc_id", "source", word_count(F.col("text")).alias("size"), shuffled.alias("_order"))
    placed = cut(with_prefix_sums(words, ["_order", "doc_id", "size", "k1"], "size", group="source"))
    # A source with words gives one at least.
    given = F.greatest(F.round("target").cast("long"), F.least(F.lit(1), F.col("source_size")))
    targets = cut(source_targets(placed).withColumn("words", given))
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    few = targets.count() <= BROADCAST_SOURCES
    sources = targets.select(F.col("source").alias("_s"), "source_size", "target", "words")
    rows = placed.join(F.broadcast(sources) if few else sources, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    # Each pass over the source reads the document once, until the source has given its words.
    begins = F.transform(F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1)), lambda n: n * F.col("source_size") + F.col("before"))
    begins = F.filter(begins, lambda begin: (begin < F.col("words")) & (F.col("size") > 0))
    reads = rows.select("k1", "k2", "source", "before", "size", "words", F.explode(begins).alias("begin"))
    read = F.least("size", F.col("words") - F.col("begin")).alias("read")
    reads = _with_slots(reads.select("k1", "k2", "source", "before", read, "begin"), targets, slots or _slots(total))
    taken = reads.groupBy("k1", "k2", "before").agg(F.sum("read").alias("taken"), F.min_by("slot", "begin").alias("first_slot"))
    return rows.join(taken, ["k1", "k2", "before"], "left").select(
        *["doc_id", "source", "size", "source_size", "target"],
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        *["first_slot", "before", "k1", "k2"],
    )


def mix_documents(docs: DataFrame, slots: int | None = None, seed: int = 0, whole: bool = False) -> DataFrame:
    """The mix itself: every document as often as it is read, with the columns of ``docs``.

    The one document of a source that is read in part ends after its last
    word taken, its words then joined by single spaces.  With ``whole``, it is read to its
    end if at least half of it is taken, and else not; a source's first document
    is always read, so no source is left out.  A text without words is not part of a mix.
    """
    layout = _layout(docs, slots, seed).filter("taken > 0")
    # Rows that repeat an ID and its text are read in turn, which is to read one of them more often.
    taken = layout.groupBy("k1", "k2").agg(
        F.sum("taken").alias("_taken"), F.min("before").alias("_before"), F.first("size").alias("_size")
    )
    if whole:
        least = F.when(F.col("_before") == 0, 1).otherwise(0)
        times = F.greatest(F.round(F.col("_taken") / F.col("_size")).cast("long"), least)
        taken = taken.withColumn("_taken", times * F.col("_size")).filter("_taken > 0")
    rows = _once(docs).join(taken, ["k1", "k2"])
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))))
    left = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD), 0)
    part = F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")
    text = F.when(left >= F.col("_size"), F.col("text")).otherwise(part)
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(left >= F.col("_size"), F.col("n_chars")).otherwise(F.length("text")))
    return rows.select(*docs.columns)


def _once(docs: DataFrame) -> DataFrame:
    """One row of each ID and text, with its key."""
    return docs.select(*row_key(), *docs.columns).dropDuplicates(["k1", "k2"])


def in_mixed_order(docs: DataFrame, slots: int | None = None, seed: int = 0) -> DataFrame:
    """The documents of a mix with their ``slot``, by which every stretch holds all sources in proportion.

    Repeated documents count as copies that the mix reads in turn, so copies of one
    document lie far apart.
    """
    keyed = docs.select(*row_key(), "source", word_count(F.col("text")).alias("size"))
    nth = F.row_number().over(Window.partitionBy("k1", "k2").orderBy("size"))
    rows = keyed.withColumn("_nth", nth).withColumn("_order", F.xxhash64(F.lit(seed), "k1"))
    placed = cut(with_prefix_sums(rows, ["_nth", "_order", "k2"], "size", group="source"))
    sources = cut(placed.groupBy("source").agg(F.greatest(F.sum("size"), F.lit(1)).alias("words")))
    total = sources.agg(F.sum("words")).first()[0] or 0
    # A text without words at the end of a source belongs to the source's last block.
    begin = F.greatest(F.least(F.col("before"), F.col("before") + F.col("size") - 1), F.lit(0))
    reads = placed.select("k1", "k2", "source", begin.alias("begin"))
    places = _with_slots(reads, sources, slots or _slots(total)).groupBy("k1", "k2").agg(F.collect_list("slot").alias("_slots"))
    columns = [c for c in docs.columns if c != "slot"]
    return _once(docs).join(places, ["k1", "k2"]).select(*columns, F.explode("_slots").alias("slot"))


def document_mix(spark: SparkSession, location: str) -> DataFrame:
    """Words that the weighted mix takes from each document of the corpus."""
    return mix_layout(table(spark, location, "documents"))
