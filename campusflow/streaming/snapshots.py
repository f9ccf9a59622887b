"""Streaming outputs written per micro-batch under ``{out}/batch={id}``.

Outputs are change logs: each batch writes only what it changed (update
mode groups, or the rows of the keys it touched), and readers take each
key's rows from its highest batch.  A batch that Spark replays after a
failure rewrites its own folder with the same rows, so replays never
duplicate output; the query's progress and the aggregation state live in
the checkpoint, and a restarted query resumes from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch={batch_id}"


def _list_done(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def list_batches(spark: SparkSession, out: str) -> list[int]:
    """Ids of the batch folders under ``out`` that finished writing."""
    return _list_done(spark, out, "batch=")


def compaction_path(out: str, upto: int) -> str:
    return f"{out.rstrip('/')}_compacted/upto={upto}"


def list_compactions(spark: SparkSession, out: str) -> list[int]:
    """Batch ids up to which ``out`` has been compacted."""
    return _list_done(spark, f"{out.rstrip('/')}_compacted", "upto=")


def latest_compaction(spark: SparkSession, out: str, before_batch: int | None = None) -> int | None:
    """The newest compaction usable for the state before ``before_batch``."""
    ids = [i for i in list_compactions(spark, out) if before_batch is None or i < before_batch]
    return ids[-1] if ids else None


def _start(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    name: str | None,
):
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "complete",
    name: str | None = None,
) -> None:
    """Process everything available now, then stop (``availableNow``)."""
    _start(stream, checkpoint, on_batch, output_mode, name).awaitTermination()


def run_all_available(queries: list[tuple[DataFrame, str, Callable[[DataFrame, int], None], str]]) -> None:
    """Start several ``availableNow`` queries together and wait for all.

    Each entry is (stream, checkpoint, on_batch, output_mode); the queries
    run concurrently in the session, each with its own checkpoint.
    """
    started = [_start(stream, checkpoint, on_batch, mode, None) for stream, checkpoint, on_batch, mode in queries]
    for query in started:
        query.awaitTermination()


def changelog_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback for update mode: append the groups this batch
    changed under its batch id.  Each batch writes only its changes; a
    replayed batch rewrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out, batch_id))

    return write


def latest_by_key(
    spark: SparkSession, out: str, schema: StructType, keys: list[str], through: int | None = None
) -> DataFrame:
    """Current result from a change log: per key, the row of the highest batch
    (up to batch ``through`` if given).

    Reading starts from the newest compaction (if any) and adds only the
    batches after it.  Rows carry their batch id; ``max_by`` over it is a
    partial aggregation, so a key changed in many batches costs one row per
    task before the shuffle.
    """
    from pyspark.sql import functions as F

    upto = latest_compaction(spark, out, None if through is None else through + 1)
    ids = [i for i in list_batches(spark, out) if (upto is None or i > upto) and (through is None or i <= through)]
    parts = []
    if upto is not None:
        parts.append(spark.read.schema(schema).parquet(compaction_path(out, upto)).withColumn("batch", F.lit(upto)))
    if ids:
        log = spark.read.schema(schema).option("basePath", out.rstrip("/")).parquet(*[batch_path(out, i) for i in ids])
        parts.append(log.withColumn("batch", F.col("batch").cast("int")))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in schema.names if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*schema.names)


def compact_changelog(spark: SparkSession, out: str, schema: StructType, keys: list[str]) -> int | None:
    """Fold a change log into one table as of its last finished batch.

    Later readers start from it and read only newer batches.  Batches are
    left in place (nothing is deleted); a compaction is written once per
    batch id and never overwritten.  Returns the batch id it covers.
    """
    ids = list_batches(spark, out)
    if not ids or ids[-1] in list_compactions(spark, out):
        return ids[-1] if ids else None
    upto = ids[-1]
    state = latest_by_key(spark, out, schema, keys, through=upto)
    state.write.mode("errorifexists").parquet(compaction_path(out, upto))
    return upto
