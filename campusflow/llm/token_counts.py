"""Token counts by source, language and tokenizer, kept up to date by deltas.

Changes arrive in batches: texts that are new, gone or revised.  Each change
turns into signed counts, a batch is stored as its sums, and the totals are
the sums of all batches.  So a change costs what it touches and not a new
count of the corpus.  A batch has a folder of its own, named by its ID, which
a repeated commit replaces: applying a batch twice counts it once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.base import slices

#: Public split pattern of the rank files: contractions, words, numbers, symbols, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
_DELTA = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def rank_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file of token ranks, from any storage that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def signed_counts(changes: DataFrame, ranks: bytes, tokenizer: str) -> DataFrame:
    """Turn changes into signed document and token counts.

    ``changes`` has ``source``, ``lang``, ``text`` and ``old_text``: a new text
    has no old one, a deleted text has no new one, a revised text has both.
    An empty text is a document without tokens.  Rows with neither text, and
    extra columns, count for nothing.
    """
    shared = changes.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        pairs = (line.split() for line in shared.value.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding(tokenizer, pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})

        def tokens(text: str | None) -> int:
            return len(encoding.encode_ordinary(text)) if text else 0

        for batch in slices(batches):
            new, old = batch.column("text").to_pylist(), batch.column("old_text").to_pylist()
            documents = pa.array([(a is not None) - (b is not None) for a, b in zip(new, old)], pa.int64())
            changed = pa.array([tokens(a) - tokens(b) for a, b in zip(new, old)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), batch.column("lang"), documents, changed], ["source", "lang", "documents", "tokens"]
            )

    columns = changes.select("source", "lang", "text", "old_text")
    counted = columns.mapInArrow(count, "source string, lang string, documents long, tokens long")
    return counted.withColumn("tokenizer", F.lit(tokenizer))


def commit(counts: DataFrame, folder: str, batch: str) -> None:
    """Store a batch's sums under its ID, in place of an earlier try."""
    sums = counts.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{folder}/batch={batch}")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after all batches.

    Groups whose documents are all gone are left out.
    """
    deltas = spark.read.schema(_DELTA).parquet(folder)
    sums = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.filter("documents <> 0 or tokens <> 0")
