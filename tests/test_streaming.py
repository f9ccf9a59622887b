"""Streaming jobs: arrival order and restarts do not change the final result."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from campusflow.plans import streams, transit
from campusflow.sources.schemas import LEDGER, REGISTRATION_EVENTS
from campusflow.sources.tables import load_tables, read_stream_table
from campusflow.streaming import ledger as ls
from campusflow.streaming import registration as rg
from campusflow.streaming.snapshots import batch_path, list_batches, list_compactions
from tests.conftest import data_dir, rows_of


def _arrival_batches(spark, events, folder, parts=4):
    """Write the events as several files in arrival order, one file per slice,
    so a stream reading one file per batch sees them arrive in that order."""
    ranked = events.withColumn("_slice", F.ntile(parts).over(Window.orderBy("ingest_ts", "event_id")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_event_dedup_keeps_first_arrival(spark, workdir):
    t = datetime(2025, 1, 1, 9)
    rows = [
        (1, t, datetime(2025, 1, 1, 10), 7, "202510", "register", "100"),
        (1, t, datetime(2025, 1, 1, 9, 30), 7, "202510", "REGISTER", "100"),
        (1, t, datetime(2025, 1, 1, 9, 30), None, "202510", "REGISTER", "100"),
        (2, t, datetime(2025, 1, 2), None, "202510", "drop", "100"),
    ]
    events = spark.createDataFrame(rows, REGISTRATION_EVENTS)
    events.write.parquet(f"{workdir}/landing/registration_events.parquet")
    stream = read_stream_table(spark, f"{workdir}/landing", "registration_events")
    got = {r.event_id: (r.ingest_ts, r.party_key, r.kind) for r in rg.run_event_dedup(spark, stream, f"{workdir}/dedup").collect()}
    assert got == {1: (datetime(2025, 1, 1, 9, 30), 7, "REGISTER"), 2: (datetime(2025, 1, 2), None, "drop")}


def test_multi_batch_streams_equal_single_batch(spark, workdir):
    location = data_dir("sf0.001")
    events = load_tables(spark, location)["registration_events"]
    folder = _arrival_batches(spark, events, f"{workdir}/arrivals/registration_events.parquet")
    many = read_stream_table(spark, f"{workdir}/arrivals", "registration_events", max_files=1)
    assert len([p for p in spark.read.parquet(folder).inputFiles()]) >= 4

    state_many = rg.run_latest_state(spark, many, f"{workdir}/state_many")
    assert len(list_batches(spark, f"{workdir}/state_many/state")) >= 4
    state_one = streams.latest_registration_state_stream(spark, location)
    assert rows_of(state_many.collect()) == rows_of(state_one.collect())

    counts_many = rg.run_registration_counts(spark, read_stream_table(spark, f"{workdir}/arrivals", "registration_events", max_files=1), f"{workdir}/counts")
    assert rows_of(counts_many.collect()) == rows_of(streams.registration_counts_stream(spark, location).collect())

    roster_many = rg.reconcile_roster_on_events(
        spark,
        read_stream_table(spark, f"{workdir}/arrivals", "registration_events", max_files=1),
        load_tables(spark, location),
        f"{workdir}/roster",
    )
    assert rows_of(roster_many.collect()) == rows_of(streams.reconcile_roster_on_events(spark, location).collect())


def test_restart_resumes_without_repeating(spark, workdir):
    location = data_dir("sf0.001")
    first = streams.registration_event_dedup(spark, location, work=f"{workdir}/dedup")
    batches = list_batches(spark, f"{workdir}/dedup/events")
    again = streams.registration_event_dedup(spark, location, work=f"{workdir}/dedup")
    assert list_batches(spark, f"{workdir}/dedup/events") == batches
    assert Counter(first.collect()) == Counter(again.collect())
    ids = [r.event_id for r in again.collect()]
    assert len(ids) == len(set(ids))


def test_ledger_stream_pass_list_equals_batch_export(spark, workdir):
    location = data_dir("sf0.001")
    ledger = load_tables(spark, location)["ledger"]
    ledger.repartition(3).write.parquet(f"{workdir}/lake/ledger.parquet")
    stream = read_stream_table(spark, f"{workdir}/lake", "ledger", max_files=1)
    got = ls.transit_passes_from_ledger_stream(spark, stream, load_tables(spark, location), f"{workdir}/passes", datetime(2025, 1, 20))
    batch = transit.transit_pass_export(spark, location, out=f"{workdir}/export")
    assert rows_of(got.collect()) == rows_of(batch.collect())


def _event(event_id, at, arrived, kind, party=7, crn="100"):
    return (event_id, at, arrived, party, "202510", kind, crn)


def _land(spark, lake, rows):
    events = spark.createDataFrame(rows, REGISTRATION_EVENTS).coalesce(1)
    events.write.mode("append").parquet(f"{lake}/registration_events.parquet")


def test_later_runs_read_the_compaction_and_newer_batches(spark, workdir):
    location = data_dir("sf0.001")
    events = load_tables(spark, location)["registration_events"]
    ranked = events.withColumn("_slice", F.ntile(4).over(Window.orderBy("ingest_ts", "event_id")))
    folder = f"{workdir}/arrivals/registration_events.parquet"
    out = f"{workdir}/dedup/events"
    for first in (1, 3):
        for i in (first, first + 1):
            ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)
        stream = read_stream_table(spark, f"{workdir}/arrivals", "registration_events", max_files=1)
        got = rg.run_event_dedup(spark, stream, f"{workdir}/dedup")
        assert list_compactions(spark, out)[-1] == list_batches(spark, out)[-1]
        assert all("_compacted" in path for path in got.inputFiles())
    assert rows_of(got.collect()) == rows_of(streams.registration_event_dedup(spark, location).collect())


def test_differing_copies_of_an_event_give_one_state_in_any_order(spark, workdir):
    t = datetime(2025, 1, 1, 9)
    rows = [
        _event(1, t, t, "drop"),
        _event(1, t + timedelta(minutes=5), t, "REGISTER"),
        _event(2, t + timedelta(minutes=3), t, "drop"),
    ]
    expected = [(7, "202510", "100", "register", t + timedelta(minutes=5), 2)]
    for name, batches in {"once": [rows], "forward": [[r] for r in rows], "back": [[r] for r in rows[::-1]]}.items():
        for batch in batches:
            _land(spark, f"{workdir}/{name}", batch)
            stream = read_stream_table(spark, f"{workdir}/{name}", "registration_events")
            got = rg.run_latest_state(spark, stream, f"{workdir}/{name}_run")
        assert [tuple(r) for r in got.collect()] == expected, name


def test_hourly_counts_drop_what_arrives_after_the_hour_closed(spark, workdir):
    t = datetime(2025, 1, 1, 9)

    def after(**by):
        return t + timedelta(**by)

    arrivals = [
        [_event(1, after(minutes=10), after(minutes=11), "register"), _event(2, after(minutes=20), after(minutes=21), "DROP")],
        [
            _event(3, after(minutes=59), after(hours=2, minutes=59), "register"),  # late, but the hour is open
            _event(1, after(minutes=10), after(hours=2, minutes=59), "register"),  # replayed
            _event(4, after(minutes=30), after(hours=3), "drop"),  # the hour closed at 12:00
        ],
        [_event(5, after(hours=5), after(hours=5), "drop")],  # closes the first hour, stays open itself
    ]
    expected = [(t, after(hours=1), 3, 2, 1)]
    _land(spark, f"{workdir}/once", [row for batch in arrivals for row in batch])
    stream = read_stream_table(spark, f"{workdir}/once", "registration_events")
    assert [tuple(r) for r in rg.run_hourly_counts(spark, stream, f"{workdir}/once_run").collect()] == expected
    for batch in arrivals:
        _land(spark, f"{workdir}/live", batch)
        stream = read_stream_table(spark, f"{workdir}/live", "registration_events")
        got = rg.run_hourly_counts(spark, stream, f"{workdir}/live_run")
    assert [tuple(r) for r in got.collect()] == expected


def test_every_roster_batch_is_a_whole_table(spark, workdir):
    location = data_dir("sf0.001")
    tables = load_tables(spark, location)
    _arrival_batches(spark, tables["registration_events"], f"{workdir}/arrivals/registration_events.parquet", parts=3)
    stream = read_stream_table(spark, f"{workdir}/arrivals", "registration_events", max_files=1)
    final = rg.reconcile_roster_on_events(spark, stream, tables, f"{workdir}/roster")
    out = f"{workdir}/roster/assignments"
    sizes = [spark.read.parquet(batch_path(out, i)).count() for i in list_batches(spark, out)]
    assert len(sizes) >= 3 and sizes == sorted(sizes) and sizes[0] >= tables["assignments"].count()
    assert sizes[-1] == final.count()


def test_stream_of_missing_table_fails_loudly(spark, workdir):
    with pytest.raises(FileNotFoundError):
        read_stream_table(spark, f"{workdir}/nowhere", "registration_events")


def test_fees_and_registrations_may_arrive_in_any_order(spark, workdir):
    t = datetime(2025, 1, 1, 9)
    events = [
        _event(1, t, t, "register", party=1),
        _event(2, t, t, "REGISTER", party=2),
        _event(3, t + timedelta(hours=1), t, "drop", party=2),
        _event(4, t, t, "register", party=3),
        _event(5, t, t, "register", party=3, crn="200"),
        _event(6, t, t, "register", party=None),
        _event(7, t, t, "register", party=4),
    ]
    fees = [(1, "22"), (3, "22"), (3, "-22"), (9, "22")]
    fees = [(p, n, "202510", "TBUS", Decimal(a), t, None) for n, (p, a) in enumerate(fees)] + [(4, 9, "202510", "tbus", Decimal(5), t, None)]
    expected = {(3, "202510", 2, Decimal(0)), (4, "202510", 1, Decimal(0))}
    for name, order in {"forward": 1, "back": -1}.items():
        lake, half = f"{workdir}/{name}", len(events) // 2
        for batch, charged in ((events[::order][:half], fees[::order][:2]), (events[::order][half:], fees[::order][2:])):
            _land(spark, lake, batch)
            spark.createDataFrame(charged, LEDGER).coalesce(1).write.mode("append").parquet(f"{lake}/ledger.parquet")
            got = streams.registrations_without_fee(spark, lake, work=f"{lake}_run")
        assert {tuple(r) for r in got.collect()} == expected, name
    assert len(list_batches(spark, f"{lake}_run/courses")) == 2
