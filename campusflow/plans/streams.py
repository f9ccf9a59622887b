"""Runnable streaming jobs over ``location``.

Each job reads its event table as a file stream with a declared schema,
drains what is available (``availableNow``) and returns the final result.
``work`` holds the checkpoint and outputs; pass the same folder again to
resume a stopped run from its checkpoint.  By default a fresh folder under
the cluster's shared folder is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import roster as rs
from campusflow.session import run_dir
from campusflow.sources.tables import load_tables, read_stream_table
from campusflow.streaming import ledger as ls
from campusflow.streaming import registration as rg
from campusflow.streaming import unbilled as ub

RUN_AS_OF = datetime(2025, 1, 20)


def registration_event_dedup(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Registration events with replays removed, one row per event id."""
    events = read_stream_table(spark, location, "registration_events")
    return rg.run_event_dedup(spark, events, work or run_dir(spark, "registration_event_dedup"))


def latest_registration_state_stream(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Current registration state per student, term and section."""
    events = read_stream_table(spark, location, "registration_events")
    return rg.run_latest_state(spark, events, work or run_dir(spark, "latest_registration_state"))


def registration_counts_stream(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Distinct events and students per term and event kind."""
    events = read_stream_table(spark, location, "registration_events")
    return rg.run_registration_counts(spark, events, work or run_dir(spark, "registration_counts"))


def hourly_registration_counts_watermarked(
    spark: SparkSession, location: str, work: str | None = None, lateness: str = "2 hours", max_files: int | None = None
) -> DataFrame:
    """Event counts per event-time hour, without events that arrived after the hour closed."""
    events = read_stream_table(spark, location, "registration_events", max_files=max_files)
    return rg.run_hourly_counts(spark, events, work or run_dir(spark, "hourly_registration_counts"), lateness)


def reconcile_roster_on_events(
    spark: SparkSession,
    location: str,
    work: str | None = None,
    sponsor_key: int = rs.SPONSOR_KEY,
    contract_num: int = rs.CONTRACT_NUM,
    schools: Sequence[str] = rs.LISTED_SCHOOLS,
    run_ts: datetime = RUN_AS_OF,
) -> DataFrame:
    """Roster reconciliation for the students and terms that events name."""
    events = read_stream_table(spark, location, "registration_events")
    return rg.reconcile_roster_on_events(
        spark,
        events,
        load_tables(spark, location),
        work or run_dir(spark, "reconcile_roster_on_events"),
        sponsor_key,
        contract_num,
        schools,
        run_ts,
    )


def transit_passes_from_ledger_stream(
    spark: SparkSession, location: str, work: str | None = None, as_of: datetime = RUN_AS_OF
) -> DataFrame:
    """Transit pass list kept current from the ledger read as a stream."""
    ledger = read_stream_table(spark, location, "ledger")
    return ls.transit_passes_from_ledger_stream(
        spark, ledger, load_tables(spark, location), work or run_dir(spark, "transit_passes_from_ledger_stream"), as_of
    )


def registrations_without_fee(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Students registered in a term who were not charged its transit fee."""
    events = read_stream_table(spark, location, "registration_events")
    ledger = read_stream_table(spark, location, "ledger")
    return ub.run_unbilled(spark, events, ledger, work or run_dir(spark, "registrations_without_fee"))
