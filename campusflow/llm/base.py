"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.session import CHECKPOINT_CONF, run_dir, shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _ensure_shared_dir(spark: SparkSession) -> None:
    """A local session without a checkpoint folder gets a temporary one."""
    sc = spark.sparkContext
    known = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not known and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="campusflow-"))
    shared_dir(spark)


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    _ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def scratch(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` on shared storage."""
    _ensure_shared_dir(spark)
    return run_dir(spark, job)


def fold(name: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its ID's text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")) % folds


def row_key(text: str = "text") -> list[Column]:
    """``k1`` and ``k2`` tell documents apart that differ in ID or text; a null ID is an ID."""
    parts = [F.col("doc_id").isNull(), F.col("doc_id"), F.col(text)]
    return [F.xxhash64(*parts).alias("k1"), F.xxhash64(F.lit(1), *parts).alias("k2")]


def with_prefix_sums(rows: DataFrame, order: list[str], value: str, group: str | None = None) -> DataFrame:
    """Add ``before`` (sum of ``value`` over all earlier rows) and ``row`` (their count).

    The order is global, or per ``group``.  Rows are range-partitioned; each
    partition's totals are summed first, so no task ever walks more than its
    own range, however large a group is.  Keep ``rows`` narrow: they are kept
    once in the checkpoint folder.
    """
    groups = [group] if group else []
    ranged = rows.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id())
    ranged = cut(ranged)
    keys = [*groups, "_part"]
    totals = ranged.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.count("*").alias("_rows"))
    # One row per range (and group in it), so this window stays small.
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    totals = totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col("_part").alias("_p"),
        F.coalesce(F.sum("_sum").over(earlier), zero).alias("_sum0"),
        F.coalesce(F.sum("_rows").over(earlier), zero).alias("_rows0"),
    )
    within = Window.partitionBy(*keys).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.select(
        "*",
        F.coalesce(F.sum(value).over(running), zero).alias("_sum1"),
        (F.row_number().over(within) - 1).alias("_rows1"),
    )
    match = placed["_part"] == totals["_p"]
    for g in groups:
        match &= placed[g].eqNullSafe(totals[f"_g_{g}"])
    return placed.join(totals, match).select(
        *rows.columns,
        (F.col("_sum0") + F.col("_sum1")).alias("before"),
        (F.col("_rows0") + F.col("_rows1")).alias("row"),
    )


def texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], name: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of text (one row at least)."""
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            floor = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, floor + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
