"""Runnable checks of newly loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import references as rf
from campusflow.session import run_dir
from campusflow.sources.sinks import write_snapshot
from campusflow.sources.tables import load_tables


def broken_references(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """How many rows of each reference column point to nothing.

    The rows themselves go to ``{out}/quarantine/{table}``, with the reference
    that they break and once for each.  Both outputs follow from one written
    list of checked values.
    """
    t = load_tables(spark, location)
    out = out or run_dir(spark, "broken_references")
    write_snapshot(rf.checked_values(t), f"{out}/values")
    checked = spark.read.parquet(f"{out}/values")
    broken = rf.broken_values(checked)
    for name in sorted({r.table for r in rf.REFERENCES}):
        write_snapshot(rf.broken_rows(t[name], name, broken), f"{out}/quarantine/{name}")
    return rf.reference_report(checked)
