"""Spark session helpers and the shared working folder.

Jobs that write (allowlists, history, snapshots, streaming checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage (HDFS, S3, ...) so any executor and a
restarted driver can see it.  The helpers here only read that setting; a
session without it is refused rather than silently given a machine-local
folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "campusflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and aggregations from runtime sizes:
    it coalesces small shuffle partitions, turns a sort-merge join into a
    broadcast join only when the measured side is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and splits skewed
    partitions (hot payees, the third-party billing account).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
        # Streams remember every event ID, which outgrows executor memory.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    Also registers it as the SparkContext checkpoint folder so that
    ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    location = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not location:
        location = sc.getCheckpointDir()
    if not location:
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder that every "
            "executor and the driver can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(location)
    return location.rstrip("/")


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/campusflow/{job}/{run_id or uuid.uuid4().hex}"
