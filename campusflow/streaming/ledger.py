"""Transit pass list maintained from ledger transactions read as a stream.

Fee transactions of active pass terms are summed per (student, term) in a
streaming aggregation whose state lives in the checkpoint.  Each micro-batch
logs only the sums that it changed; the pass list is then rebuilt from every
group's latest sum and the allowlist file is rewritten.  Only a group's net
over everything seen so far matters, so a student who paid and was refunded
loses the pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from campusflow.functions.cards import PASS_PREFIX
from campusflow.operators import transit as tr
from campusflow.sources.sinks import read_allowlist, write_allowlist
from campusflow.sources.tables import Tables
from campusflow.streaming.snapshots import changelog_writer, compact_changelog, latest_by_key, run_available

FEE_NET_KEY = ["party_key", "term_code"]
FEE_NET_SCHEMA = StructType(
    [
        StructField("party_key", LongType()),
        StructField("term_code", StringType()),
        StructField("net_amount", DecimalType(27, 2)),
    ]
)


def streaming_fee_nets(ledger: DataFrame, terms: DataFrame, as_of: datetime, fee_code: str = tr.TRANSIT_FEE) -> DataFrame:
    """Running fee sums per (party_key, term_code) over a ledger stream.

    The active terms are a small static table; the stream-static semi join
    keeps only their transactions before the stateful aggregation.
    """
    active = tr.active_pass_terms(terms, as_of).select("term_code")
    return (
        tr.fee_rows(ledger, fee_code)
        .join(active, "term_code", "left_semi")
        .groupBy("party_key", "term_code")
        .agg(F.sum("amount").cast("decimal(27,2)").alias("net_amount"))
    )


def transit_passes_from_ledger_stream(
    spark: SparkSession,
    ledger_stream: DataFrame,
    tables: Tables,
    work: str,
    as_of: datetime,
    fee_code: str = tr.TRANSIT_FEE,
    prefix: str = PASS_PREFIX,
) -> DataFrame:
    """Drain the ledger stream, rewriting the allowlist after each batch.

    A batch reads the sums of its own and earlier batches only, so a replayed
    batch produces the same file.  Returns the final allowlist.
    """
    nets_out = f"{work}/fee_nets"
    allowlist = f"{work}/allowlist"
    log_changes = changelog_writer(nets_out)

    def on_batch(nets: DataFrame, batch_id: int) -> None:
        log_changes(nets, batch_id)
        current = latest_by_key(spark, nets_out, FEE_NET_SCHEMA, FEE_NET_KEY, through=batch_id)
        write_allowlist(tr.passes_from_fee_nets(current, tables["parties"], tables["cards"], prefix), allowlist)

    nets = streaming_fee_nets(ledger_stream, tables["terms"], as_of, fee_code)
    run_available(nets, f"{work}/checkpoint", on_batch, output_mode="update")
    compact_changelog(spark, nets_out, FEE_NET_SCHEMA, FEE_NET_KEY)
    return read_allowlist(spark, allowlist)
