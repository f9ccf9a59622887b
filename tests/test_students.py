"""Student accounts, enrolment and sponsor bills on small hand-built tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from campusflow.operators import enrolment as en
from campusflow.operators import receivables as rc
from campusflow.plans import students
from campusflow.sources.schemas import ASSIGNMENT_SNAPSHOTS, ASSIGNMENTS, LEARNERS, LEDGER, PARTIES, REGISTRATION_EVENTS, TERMS
from tests.conftest import data_dir, rows_of

AS_OF = datetime(2025, 1, 20)
D = Decimal


def _ledger(spark, rows):
    """Rows of (student, amount, age in days), in one term and of one code unless given."""
    full = [(p, n, t[0] if t else "202510", t[1] if len(t) > 1 else "TUIT", D(a), AS_OF - timedelta(days=age), "x") for n, (p, a, age, *t) in enumerate(rows)]
    return spark.createDataFrame(full, LEDGER)


def _aging(spark, rows):
    return {r.party_key: tuple(map(int, r[1:])) for r in rc.receivables_aging(_ledger(spark, rows), AS_OF).collect()}


def test_credits_pay_the_oldest_charges_first(spark):
    rows = [
        *[(1, "100", 100), (1, "50", 10), (1, "-120", 50)],
        *[(2, "10", 30), (2, "10", 30.01), (2, "10", 60), (2, "10", 60.01), (2, "10", 90), (2, "10", 90.01)],
        *[(3, "10", 5), (3, "-10", 200)],  # paid in advance
        *[(4, "10", 5), (4, "-30", 5)],  # overpaid
        *[(5, "10", 0), (5, "10", -0.01)],  # the last row is not yet posted
        (6, "-5", 1),
    ]
    assert _aging(spark, rows) == {1: (30, 0, 0, 0, 30), 2: (10, 20, 20, 10, 60), 5: (10, 0, 0, 0, 10)}


def test_aging_equals_paying_charge_by_charge(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(40), str(rng.randrange(-150, 200)), rng.randrange(130)) for _ in range(1500)]
    expected = {}
    for party in range(40):
        credit = -sum(int(a) for p, a, _ in rows if p == party and int(a) < 0)
        due = [0, 0, 0, 0]
        for age, amount in sorted(((age, int(a)) for p, a, age in rows if p == party and int(a) > 0), reverse=True):
            paid = min(credit, amount)
            credit -= paid
            due[0 if age <= 30 else 1 if age <= 60 else 2 if age <= 90 else 3] += amount - paid
        if sum(due):
            expected[party] = (*due, sum(due))
    assert _aging(spark, rows) == expected and len(expected) > 5


def test_aging_needs_no_window(spark):
    plan = students.student_receivables_aging(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Join" not in plan


def _assignment(party, sponsor, contract, priority, deleted=None, authorised="Y", term="202510"):
    return (party, sponsor, contract, term, priority, deleted, authorised, "Y", None, AS_OF)


def test_each_student_is_billed_to_one_contract(spark):
    rows = [
        *[_assignment(1, 9, 1, 2), _assignment(1, 5, 7, 1), _assignment(1, 5, 3, 1), _assignment(1, 5, 3, 1), _assignment(1, 6, 1, 1)],
        *[_assignment(2, 9, 1, 1, "D"), _assignment(2, 9, 2, 1, authorised="N"), _assignment(2, 9, 3, 8, "X")],
        *[_assignment(3, 9, 1, 1), _assignment(4, 9, 1, 1)],
    ]
    ledger = _ledger(
        spark,
        [
            *[(1, "100", 1), (1, "100", 1), (1, "-30", 1), (1, "500", 1, "202530"), (1, "-900", 1, "202510", "PAYC")],
            *[(2, "10", 1), (2, "7", 1, "202510", "payc"), (2, "99", 1, "202510", "REFN")],
            *[(3, "10", 1), (3, "-10", 1), (5, "10", 1)],
        ],
    )
    lines = rc.sponsor_bill_lines(spark.createDataFrame(rows, ASSIGNMENTS), ledger)
    assert {tuple(r) for r in lines.collect()} == {(5, 3, "202510", 1, D(170)), (9, 3, "202510", 2, D(17))}


def test_bill_totals_add_up_to_the_lines(spark, workdir):
    lines = students.sponsor_billing(spark, data_dir("sf0.01"), out=workdir).collect()
    sums = defaultdict(lambda: [0, D(0)])
    for r in lines:
        entry = sums[r.sponsor_key, r.contract_num, r.term_code]
        entry[0] += 1
        entry[1] += r.charges
    assert len({(r.party_key, r.term_code) for r in lines}) == len(lines) > 0
    totals = spark.read.parquet(f"{workdir}/totals").collect()
    assert {tuple(r)[:3]: [r.students, r.charges] for r in totals} == dict(sums)


def test_history_of_missing_and_deleted_rows(spark):
    days = [datetime(2025, month, 1) for month in range(1, 6)]
    states = {1: "L.LLL", 2: "..D.L", 3: "LDDL.", 4: "LLLLL"}  # by student: live, deleted or no row
    rows = [
        (party, 1, 2, "202510", n, {"L": None, "D": "D"}[mark], days[n])
        for party, marks in states.items()
        for n, mark in enumerate(marks)
        if mark != "."
    ]
    rows += [(3, 1, 2, "202510", 9, "X", days[0]), (3, 1, 2, "202510", 9, "D", days[0]), rows[0]]
    found = defaultdict(list)
    for r in en.assignment_history(spark.createDataFrame(rows, ASSIGNMENT_SNAPSHOTS)).orderBy("party_key", "step").collect():
        assert r.step == len(found[r.party_key]) + 1
        found[r.party_key].append((days.index(r.snapshot_ts), r.old_state, r.new_state))
    assert found == {
        1: [(0, "absent", "live"), (1, "live", "absent"), (2, "absent", "live")],
        2: [(2, "absent", "deleted"), (3, "deleted", "absent"), (4, "absent", "live")],
        3: [(0, "absent", "live"), (1, "live", "deleted"), (3, "deleted", "live"), (4, "live", "absent")],
        4: [(0, "absent", "live")],
    }


def _terms(spark):
    start, end = datetime(2025, 1, 15), datetime(2025, 5, 31)
    rows = [
        ("202510", "Spring", start, end, "Y", None, None, [(1002, 20001)]),
        ("202520", "Summer", start, end, "Y", None, None, [(1002, 1)]),
        ("202530", "Fall", start, end, None, None, None, [(1002, 20001)]),
    ]
    return spark.createDataFrame(rows, TERMS)


def _event(event_id, hours, kind, party, crn="100", term="202510"):
    at = datetime(2025, 1, 15) + timedelta(hours=hours)
    return (event_id, at, at + timedelta(days=event_id % 7), party, term, kind, crn)


def test_covered_students_without_a_course(spark):
    covered = [_assignment(p, 1002, 20001, 1) for p in range(1, 6)] + [_assignment(6, 1002, 20001, 1, "D")]
    covered += [_assignment(1, 1002, 20001, 1, term="202520"), _assignment(1, 1002, 20001, 1, term="202530")]
    events = [
        *[_event(1, 1, "register", 1), _event(2, 2, "drop", 1), _event(1, 1, "register", 1), _event(3, 1, "drop", 1, "200")],
        *[_event(4, 2, "register", 2), _event(5, 2, "drop", 2)],  # tied in time: the larger ID counts
        *[_event(6, 2, "drop", 3), _event(6, 2, "REGISTER", 3)],  # tied in both: registered
        *[_event(8, 3, "drop", 4), _event(7, 4, "register", 4), _event(9, 5, "drop", 4, "200")],
        _event(10, 1, "register", None),
    ]
    got = en.without_registration(
        _terms(spark), spark.createDataFrame(covered, ASSIGNMENTS), spark.createDataFrame(events, REGISTRATION_EVENTS)
    )
    start = datetime(2025, 1, 15)
    assert {tuple(r) for r in got.collect()} == {
        (1, "202510", 2, start + timedelta(hours=2)),
        (2, "202510", 1, start + timedelta(hours=2)),
        (5, "202510", 0, None),
    }


def test_pace_counts_seats_at_the_end_of_each_day(spark):
    events = [
        *[_event(1, -70, "register", 1), _event(2, -69, "register", 1, "200"), _event(3, 5, "drop", 1)],
        *[_event(4, -30, "drop", 2), _event(5, 30, "register", 2), _event(6, 31, "drop", 2)],  # never overnight
        *[_event(7, 100, "register", None), _event(8, 100, "register", 1, term="300000")],
    ]
    got = en.enrolment_pace(spark.createDataFrame(events, REGISTRATION_EVENTS), _terms(spark)).orderBy("day").collect()
    assert [tuple(r) for r in got] == [("202510", day, 2 if day < 0 else 1, 1) for day in range(-3, 2)]


def test_outcomes_of_students_with_odd_records(spark):
    learners = [
        *[(1, "202410", "Y", None), (1, "202430", "C", None)],
        *[(2, "202410", "Y", None), (2, "202410", "C", None), (2, "202510", None, None)],  # not later, or without a type
        *[(3, "202430", "Y", None), (3, "202410", "Y", None), (3, "202430", "N", None)],  # no such party
        (4, "202430", "C", None),
    ]
    parties = [(p, None, "P", None, None, None, "700101" if p == 1 else None, None, None, None) for p in (1, 2, 4)]
    assignments = [_assignment(1, 1002, 20001, 1, "D"), _assignment(1, 1002, 20001, 2, term="202530"), _assignment(2, 1002, 1, 1)]
    got = en.dual_enrolment_outcomes(
        spark.createDataFrame(learners + learners, LEARNERS), spark.createDataFrame(parties, PARTIES), spark.createDataFrame(assignments, ASSIGNMENTS)
    )
    assert {tuple(r) for r in got.collect()} == {("202410", "700101", True, 1, 1), ("202410", None, False, 2, 1)}


@pytest.mark.parametrize("name", ["roster_assignment_history", "enrolment_pace", "student_receivables_aging"])
def test_empty_tables_give_empty_reports(spark, workdir, name):
    for table, schema in {
        "assignment_snapshots": ASSIGNMENT_SNAPSHOTS,
        "registration_events": REGISTRATION_EVENTS,
        "ledger": LEDGER,
        "terms": TERMS,
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{workdir}/{table}.parquet")
    assert not rows_of(getattr(students, name)(spark, workdir).collect())
