"""Writing results: allowlist files, run history and table snapshots.

All writers are idempotent per run so a retried job (or a lost executor
whose tasks are re-run) never leaves duplicates behind.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from campusflow.operators.common import ts

ALLOWLIST_SCHEMA = StructType([StructField("cardnumber", StringType(), True)])
HISTORY_SCHEMA = StructType(
    [
        StructField("run_ts", TimestampNTZType(), True),
        StructField("cardnumber", StringType(), True),
        StructField("run_id", StringType(), True),
    ]
)


def run_id_of(run_ts: datetime) -> str:
    """Text id of a run, used as the history partition value."""
    return run_ts.strftime("%Y%m%dT%H%M%S")


def write_allowlist(passes: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the allowlist at ``path``: one column, no header, CRLF line ends.

    The result is a folder of CSV part files, written in parallel.  Consumers
    that need exactly one file can ask for ``single_file``, which funnels the
    (one-column, bounded by the number of cards) list through one writer task.
    """
    out = passes.select(F.col("cardnumber").cast("string"))
    if single_file:
        out = out.repartition(1)  # only the finished list meets in one task
    (
        out.write.mode("overwrite")
        .option("header", "false")
        .option("lineSep", "\r\n")
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")  # spaces belong to a pass number
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_allowlist(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALLOWLIST_SCHEMA).option("header", "false").option("lineSep", "\r\n").csv(path)


def append_history(passes: DataFrame, path: str, run_ts: datetime) -> None:
    """Log one (run_ts, cardnumber) row per exported pass under the run's id.

    A run owns the folder ``run_id=<id>`` and replaces it as a whole, so a
    retry replaces only its own rows, also where it has none left.
    """
    logged = passes.select(ts(run_ts).alias("run_ts"), F.col("cardnumber"))
    logged.write.mode("overwrite").parquet(f"{path}/run_id={run_id_of(run_ts)}")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a table's next state to a new folder; refuses to overwrite.

    Parquet has no in-place update, so each change produces a new snapshot
    and the input snapshot is never written over while it is being read.
    """
    df.write.mode("errorifexists").parquet(path)
