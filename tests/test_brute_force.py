"""Queries without reference SQL, checked against brute-force Python answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from campusflow.functions.rules import FUND_GROUPS
from campusflow.plans import hierarchy, payables, streams, transit
from campusflow.sources.tables import read_table
from tests.conftest import data_dir


def _label(code):
    if code is None:
        return None
    for prefix, label in FUND_GROUPS:
        if code.startswith(prefix):
            return label
    return code


def test_check_amount_quantiles_rank_error(spark):
    location = data_dir("sf0.01")
    amounts = defaultdict(list)
    for r in read_table(spark, location, "checks").collect():
        amounts[r.bank_code].append(float(r.check_amt))
    for row in payables.check_amount_quantiles(spark, location).collect():
        values = sorted(amounts[row.bank_code])
        n = len(values)
        assert row.rows == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (row.bank_code, q, got)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_students_within_five_percent(spark):
    location = data_dir("sf0.01")
    students, rows = defaultdict(set), Counter()
    for r in read_table(spark, location, "ledger").collect():
        students[r.term_code].add(r.party_key)
        rows[r.term_code] += 1
    got = {r.term_code: (r.students, r.rows) for r in transit.approx_distinct_students_by_term(spark, location).collect()}
    assert set(got) == set(rows)
    for term, (approx, n) in got.items():
        assert n == rows[term]
        assert abs(approx - len(students[term])) <= 0.05 * len(students[term])


def test_approx_distinct_payees_within_five_percent(spark):
    location = data_dir("sf0.01")
    labels = defaultdict(set)
    for r in read_table(spark, location, "invoice_lines").collect():
        if r.fund_code is not None:
            labels[r.invoice_code].add(_label(r.fund_code))
    payees = defaultdict(set)
    for r in read_table(spark, location, "invoice_payments").collect():
        for label in labels.get(r.invoice_code, ()):
            payees[label]
            if r.party_key is not None:
                payees[label].add(r.party_key)
    got = {r.fund: r.payees for r in payables.approx_distinct_payees_by_fund(spark, location).collect()}
    assert set(got) == set(payees)
    for label, approx in got.items():
        assert abs(approx - len(payees[label])) <= 0.05 * max(1, len(payees[label]))


def test_consolidation_log_brute_force(spark):
    location = data_dir("odd")
    nodes = read_table(spark, location, "lms_nodes").collect()
    protected = ("Manually-Created Courses", "DemoShell DemoShell")
    removable = {
        n.node_id
        for n in nodes
        if n.node_type == "account" and n.parent_id == 1 and not any(p in (n.name or "") for p in protected)
    }
    moved = {n.node_id for n in nodes if n.node_type == "course" and n.parent_id in removable}
    parent_after = {n.node_id: (1 if n.node_id in moved else n.parent_id) for n in nodes}
    children = Counter(p for p in parent_after.values() if p is not None)
    expected = {("course", c): ("move", "done") for c in moved}
    expected.update({("account", a): ("delete", "refused" if children[a] else "done") for a in removable})
    got = {(r.entity, r.id): (r.action, r.status) for r in hierarchy.consolidation_log(spark, location).collect()}
    assert got == expected


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_hourly_counts_single_batch(spark, zone):
    location = data_dir("sf0.001")
    events = read_table(spark, location, "registration_events").collect()
    hour_of = {e: e.event_ts.replace(minute=0, second=0, microsecond=0) for e in events}
    in_time = [e for e in events if e.ingest_ts < hour_of[e] + timedelta(hours=3)]
    assert len(in_time) < len(events)
    watermark = max(e.event_ts for e in in_time) - timedelta(hours=2)
    hours = Counter(hour for _, hour, _ in {(e.event_id, hour_of[e], e.kind.lower()) for e in in_time})
    expected = {h: n for h, n in hours.items() if h + timedelta(hours=1) <= watermark}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = streams.hourly_registration_counts_watermarked(spark, location).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.hour_start: r.events for r in rows} == expected
    assert all(r.hour_end - r.hour_start == timedelta(hours=1) for r in rows)
