"""Payment, vendor, pass and load audits on small hand-built tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from campusflow.operators import pass_history as ph
from campusflow.operators import payment_audit as pa
from campusflow.operators import references as rf
from campusflow.operators import vendor_matching as vm
from campusflow.operators.graph import components
from campusflow.plans import load_checks, payables
from campusflow.sources.schemas import CARDS, CHECKS, INVOICE_PAYMENTS, LEDGER, PARTIES, PASS_HISTORY, SCHEMAS, TERMS
from campusflow.sources.tables import load_tables
from tests.conftest import data_dir

D = Decimal
DAY = datetime(2024, 3, 1)


def _payments(spark, rows):
    return spark.createDataFrame([(i, c, p, n, None, None, D(a)) for i, c, p, a, n in rows], INVOICE_PAYMENTS)


def _checks(spark, rows):
    return spark.createDataFrame([(c, "B01", DAY + timedelta(days=d), D(1), v, None) for c, d, v in rows], CHECKS)


def _party(key, name=None, tax_id=None, cities=(), vendor=True):
    profiles = [(None, None, city, *[None] * 8) for city in cities or [None]] if vendor else None
    return (key, f"V{key}", "C", name, name, tax_id, None, None, None, profiles)


def test_duplicate_payments_up_to_thirty_days(spark):
    checks = [("A", 0, None), ("B", 30, None), ("C", 60.001, None), ("D", 5, "Y"), ("E", 400, None), ("F", 400, None), ("E", 500, None)]
    payments = [
        *[("I1", "A", 1, "10", None), ("I2", "B", 1, "10", None), ("I3", "C", 1, "10", None), ("I4", "D", 1, "10", None)],
        ("I1", "A", 1, "10", None),  # loaded twice
        *[("I5", "F", None, "7", None), ("I5", "E", 2, "7", None), ("I5", "E", 3, "7", None)],  # tied dates, one invoice
        *[("I6", "A", None, "5", None), ("I7", "B", None, "5", None)],  # no payee, no shared invoice
        *[("I8", "A", 1, "-3", None), ("I8", "B", 1, "-3", None)],
    ]
    got = pa.duplicate_payments(_payments(spark, payments), _checks(spark, checks))
    found = {(r.party_key, r.first_check, r.second_check, r.first_invoice, r.second_invoice, r.same_invoice) for r in got.collect()}
    assert found == {(1, "A", "B", "I1", "I2", False), (2, "E", "F", "I5", "I5", True), (3, "E", "F", "I5", "I5", True)}
    assert got.count() == 3


def test_duplicate_payments_are_joined_by_key(spark):
    plan = payables.duplicate_payment_audit(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_duplicate_payments_leave_out_missing_codes(spark):
    payments = [
        *[(None, "A", 1, "10", None), (None, "B", 1, "10", None), ("I1", "B", 1, "10", None)],  # no invoice
        *[("I2", None, 2, "10", None), ("I2", "A", 2, "10", None), ("I3", None, 2, "10", None)],  # no check
        *[("I4", "A", None, "10", None), ("I4", "B", 3, "10", None), ("I4", "B", 3, "10", None)],  # no payee, loaded twice
        *[("I5", "A", 4, "10", None), ("I6", "A", 4, "10", None)],  # one check
    ]
    got = pa.duplicate_payments(_payments(spark, payments), _checks(spark, [("A", 0, None), ("B", 1, None)])).collect()
    assert [(r.party_key, r.first_check, r.second_check, r.first_invoice, r.same_invoice) for r in got] == [(None, "A", "B", "I4", True)]


def test_payments_that_nothing_matches_are_left_out_before_any_join(spark):
    plan = payables.duplicate_payment_audit(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(plan) if "Relation [invoice_code" in line]
    assert scans
    for i in scans:
        assert "Window" in next(line for line in reversed(plan[:i]) if "Window" in line or "Join" in line)


def test_taxpayers_at_the_threshold(spark):
    parties = [_party(1, tax_id="T1"), _party(2, tax_id="T1"), _party(3, tax_id=" "), _party(4), _party(5, tax_id="t1")]
    payments = [
        *[("I1", "A", 1, "400", None), ("I2", "A", 2, "200", None), ("S3", "A", 2, "999", None)],
        *[("I4", "A", 3, "600", None), ("I4", "A", 3, "600", None)],  # loaded twice
        *[("I5", "A", 4, "599.99", None), ("I6", "A", 5, "600", None), ("I7", "A", 99, "700", None)],
        *[("I8", "A", None, "300", " Ann b"), ("I9", "A", None, "300", "ANN B "), ("I10", "A", None, "900", None), ("I11", "A", None, "900", " ")],
        *[("I12", "V", 4, "900", None), ("I13", "N", 4, "900", None)],
    ]
    checks = [("A", 0, None), ("A", 9, None), ("V", 0, "N"), ("N", 400, None)]
    got = pa.taxpayer_totals(_payments(spark, payments), _checks(spark, checks), spark.createDataFrame(parties, PARTIES), 2024, "600.00")
    assert {tuple(r) for r in got.collect()} == {
        ("T1", 1, None, 2, 2, D(600)),
        (None, 3, None, 1, 1, D(600)),
        ("t1", 5, None, 1, 1, D(600)),
        (None, 99, None, 1, 1, D(700)),
        (None, None, "ANN B", 0, 2, D(600)),
    }


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    links = chain[::2] + [(b, a) for a, b in chain[1::2]] + [(7, i) for i in range(1000, 1200)] + [(3, 3), (3, None), (8, 9)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(101, 401)} | {i: 7 for i in range(1000, 1200)} | {9: 8}
    assert {node: root for node, root in got.items() if node != root} == expected


def test_vendor_groups_carry_over(spark):
    parties = [
        _party(9, "Acme", " T1 "),
        _party(5, "ACME ", None, ["Lakemont", "Kingsport"]),
        _party(7, "Other", "t1", ["Fairhaven"]),
        _party(8, "other ", "", [" fairhaven"]),
        _party(6, "acme", None, ["kingsport"]),
        *[_party(1, None, " "), _party(2, None, " "), _party(3, "", None, [""]), _party(4, "Acme", "T1", vendor=False)],
    ]
    got = vm.duplicate_vendors(spark.createDataFrame(parties, PARTIES)).collect()
    assert {tuple(r) for r in got} == {(p, 7, 3) for p in (7, 8, 9)} | {(5, 5, 2), (6, 5, 2)}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _pairs(left, right, percent=15):
    edits = {(a, b): _edits(a, b) for a in left for b in right}
    return {(a, b, n) for (a, b), n in edits.items() if n * 100 <= percent * max(len(a), len(b))}


def test_similar_names_equal_brute_force(spark):
    rng = random.Random(3)
    roots = ["".join(rng.choice("abcé ") for _ in range(n)).strip() or "a" for n in (1, 3, 6, 7, 8, 13, 14, 20, 27, 41, 60)]

    def changed(name):
        for _ in range(rng.randrange(len(name) // 5 + 2)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "a", "é", "zz"]) + name[at + rng.randrange(2) :]
        return name or "b"

    left, right = ({changed(rng.choice(roots)) for _ in range(400)} for _ in range(2))
    names = [spark.createDataFrame([(n,) for n in side], "name string") for side in (left, right)]
    expected = _pairs(left, right)
    assert {tuple(r) for r in vm.similar_names(*names).collect()} == expected and len(expected) > 300


@settings(max_examples=15, deadline=None)
@given(st.text("ab", min_size=1, max_size=30), st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["", "a", "b", "ab"])), max_size=6))
def test_a_near_name_is_never_missed(spark, name, edits):
    other = name
    for at, text in edits:
        other = other[:at] + text + other[at + 1 :] or "a"
    frames = [spark.createDataFrame([(n,)], "name string") for n in (name, other)]
    assert {tuple(r) for r in vm.similar_names(*frames).collect()} == _pairs([name], [other])


def test_payees_match_their_nearest_vendor(spark):
    parties = [_party(4, "Acme West Co"), _party(2, "ACME-WEST CO."), _party(3, "Acme Vest Co"), _party(1, "Acme West Co", vendor=False), _party(5, " - ")]
    payments = [
        *[("I1", "A", None, "10", "acme west co "), ("I1", "A", None, "10", "acme west co "), ("I2", "B", None, "-5", "Acme/West Co")],
        *[("I3", "A", None, "1", "nobody"), ("I4", "A", None, "1", " ?"), ("I5", "A", None, "1", None), ("I6", "A", 7, "1", "Acme West Co")],
    ]
    got = vm.payee_vendor_matches(_payments(spark, payments), spark.createDataFrame(parties, PARTIES))
    assert {tuple(r) for r in got.collect()} == {("acme west co", 3, D(15), 3, 2, 0), ("nobody", 1, D(1), 0, None, None)}


def _history(spark, runs):
    rows = [(run, DAY + timedelta(days=day, minutes=n), card) for run, day, cards in runs for n, card in enumerate(cards)]
    return spark.createDataFrame(rows, PASS_HISTORY)


def test_validity_of_passes_over_runs(spark):
    # The first run sorts last by its ID and was repeated after the second.
    runs = [("z", 0, "xy"), ("b", 1, "xx"), ("z", 1.5, "y"), ("c", 2, "y"), ("d", 3, "xyy")]
    got = {tuple(r) for r in ph.pass_validity(_history(spark, runs)).collect()}
    assert got == {("x", "z", "b", 2, "c"), ("x", "d", "d", 1, None), ("y", "z", "z", 1, "b"), ("y", "c", "d", 2, None)}
    counts = {r.run_id: tuple(r)[1:5] for r in ph.history_runs(_history(spark, runs)).collect()}
    assert counts == {"z": (3, 2, "x", "y"), "b": (2, 1, "x", "x"), "c": (1, 1, "y", "y"), "d": (3, 2, "x", "y")}


def test_audit_sees_only_what_a_run_could_know(spark):
    # Runs at noon of days 0, 10, 10 and 20; the term's passes are valid from day 5.
    cards = {1: "72100000001", 2: "72100000002", 3: "72100000003"}
    runs = [("r0", 0.5, [cards[1]]), ("r1", 10.5, [cards[1], cards[3]]), ("r2", 10.5, [cards[1], cards[2]]), ("r3", 20.5, [cards[1]])]
    terms = [("202410", "Spring", DAY, DAY, "Y", DAY + timedelta(days=5), DAY + timedelta(days=90), None)]
    fees = [(1, "30", -3), (1, "-30", 12), (2, "30", 10.5), (3, "30", 10.6), (3, "30", 30), (9, "30", 1)]
    ledger = [(p, n, "202410", "TBUS", D(a), DAY + timedelta(days=d), None) for n, (p, a, d) in enumerate(fees)]
    parties = [(p, f"K0000000{p}", "P", *[None] * 7) for p in cards]
    issued = [(str(p), None, None, DAY + timedelta(days=15 if p == 3 else -99)) for p in cards]
    got = ph.pass_audit(
        _history(spark, runs),
        spark.createDataFrame(terms, TERMS),
        spark.createDataFrame(ledger, LEDGER),
        spark.createDataFrame(parties, PARTIES),
        spark.createDataFrame(issued, CARDS),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("r0", cards[1], "unearned"),
        ("r1", cards[3], "unearned"),
        ("r1", cards[2], "missing"),
        ("r3", cards[1], "unearned"),
        ("r3", cards[2], "missing"),
        ("r3", cards[3], "missing"),
    }


def test_quarantine_holds_every_broken_row(spark, workdir):
    location = data_dir("odd")
    report = {r.reference: r for r in load_checks.broken_references(spark, location, out=workdir).collect()}
    assert len(report) == 14 and sum(r.broken for r in report.values()) > 0
    kept = dict.fromkeys(report, 0)
    for name in {r.table for r in rf.REFERENCES}:
        rows = spark.read.parquet(f"{workdir}/quarantine/{name}")
        assert rows.columns == ["reference", *SCHEMAS[name].names]
        kept |= {r.reference: r["count"] for r in rows.groupBy("reference").count().collect()}
    assert kept == {name: r.broken for name, r in report.items()}


def test_looking_for_broken_rows_shuffles_no_table(spark, workdir, monkeypatch):
    plans = []
    monkeypatch.setattr(load_checks, "write_snapshot", lambda df, path: (plans.append(df._jdf.queryExecution().executedPlan().toString()), df.write.parquet(path)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        load_checks.broken_references(spark, data_dir("sf0.001"), out=workdir)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans[0].count("hashpartitioning") == 1  # values and targets meet once
    assert len(plans) == 8 and not any("hashpartitioning" in plan for plan in plans[1:])


@pytest.mark.parametrize("rows", [0, 1])
def test_sound_references_are_reported_too(spark, rows):
    tables = load_tables(spark, data_dir("sf0.001"))
    for name, schema in SCHEMAS.items():
        tables = tables.with_table(name, spark.createDataFrame([tuple([None] * len(schema))] * rows, schema))
    report = rf.reference_report(rf.checked_values(tables)).collect()
    assert len(report) == 14 and {tuple(r)[1:] for r in report} == {(rows, rows, 0)}
