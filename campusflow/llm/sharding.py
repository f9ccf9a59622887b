"""Sharding: contiguous shards of nearly equal bytes.

Documents are put in order of their ID, or of a column that is named.  A document belongs to the shard in
which the middle of its bytes falls when the whole corpus is cut at equal
byte targets.  The prefix sums come from per-partition totals, so the work is
spread however large the corpus is, and only IDs, sizes and checksums are
shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.base import table, with_prefix_sums

SHARDS = 24
#: Bytes that each record takes beside its text.
RECORD_BYTES = 8
_ORDER = ["place", "doc_id", "text_crc32", "size"]


def _keys(by: str | None) -> list[Column]:
    """What rows are ordered by, ``by`` first."""
    text = F.coalesce(F.col("text"), F.lit(""))
    first = F.col(by) if by else F.lit(0)
    return [
        first.alias("place"),
        F.col("doc_id"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.octet_length(text) + F.lit(RECORD_BYTES).cast("long")).alias("size"),
    ]


def shard_layout(docs: DataFrame, shards: int = SHARDS, by: str | None = None) -> DataFrame:
    """Shard and slot of every document, in the order of ``by`` (its ID, if not given) and then its ID.

    ``slot`` counts from 0 without gaps in each shard.  Null texts count as
    empty, a null ID comes first, repeated rows each get a slot of their own,
    and no documents give no rows.  Only ``doc_id`` and ``text`` are read.
    """
    placed = with_prefix_sums(docs.select(*_keys(by)), _ORDER, "size")
    total = placed.agg(F.max(F.col("before") + F.col("size")).alias("_total"))
    middle = 2 * F.col("before") + F.col("size")
    # Twice the bytes times the shards stays within a long up to 10^17 bytes.
    cut_at = F.floor(middle * F.lit(shards) / (2 * F.col("_total")))
    placed = placed.join(F.broadcast(total)).withColumn("shard", F.least(cut_at, F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("row").alias("_first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "place",
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("row") - F.col("_first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, by: str | None = None) -> DataFrame:
    """The documents with all their columns and their ``shard``, without shuffling a text.

    The first key of each shard is looked up in the layout; a row is then
    placed by comparing its own key.  Copies of one row stay together, so a
    shard can exceed its target by the copies of one document.
    """
    layout = shard_layout(docs, shards, by)
    starts = layout.groupBy("shard").agg(F.min(F.struct(*_ORDER)).alias("start"))
    starts = starts.agg(F.sort_array(F.collect_list(F.struct("start", "shard"))).alias("_starts"))  # one per shard
    key = F.struct(*_keys(by))
    kept = [c for c in docs.columns if c != "shard"]
    placed = docs.select(*kept, key.alias("_key")).join(F.broadcast(starts))
    reached = F.filter("_starts", lambda s: s["start"] <= F.col("_key"))
    return placed.select(*kept, F.element_at(reached, -1)["shard"].alias("shard"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Where each document of the corpus goes among 24 shards."""
    return shard_layout(table(spark, location, "documents")).drop("place")
