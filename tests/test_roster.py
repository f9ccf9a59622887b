"""Roster reconciliation: every cell of the action table, and idempotence."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from campusflow.operators import roster as rs
from campusflow.sources.schemas import ASSIGNMENTS, LEARNERS, PARTIES, TERMS

RUN = datetime(2025, 1, 20)
T = "202510"


def _tables(spark):
    terms = spark.createDataFrame(
        [
            (T, "Spring", datetime(2025, 1, 1), datetime(2025, 5, 1), "Y", None, None, [(1002, 20001)]),
            ("202420", "Summer", datetime(2024, 6, 1), datetime(2024, 8, 1), "N", None, None, [(1002, 20001)]),
            ("202430", "Fall", datetime(2024, 8, 1), datetime(2024, 12, 1), "Y", None, None, [(1002, 99999)]),
        ],
        TERMS,
    )

    def party(key, school):
        return (key, f"K{key:08d}", "P", None, None, None, school, None, None, None)

    # Student keys encode the cell: 1x listed school, 2x no school, 3x other type / unlisted, 4x no learner.
    parties = spark.createDataFrame(
        [party(k, "700101") for k in (11, 12, 13)]
        + [party(k, None) for k in (21, 22, 23)]
        + [party(k, "999999") for k in (31, 32, 33)]
        + [party(k, "700101") for k in (34, 35)],
        PARTIES,
    )
    learners = spark.createDataFrame(
        [(k, T, "Y", None) for k in (11, 12, 13, 21, 22, 23, 31, 32, 33)]
        + [(34, T, "N", None), (35, T, None, None), (11, "202420", "Y", None), (12, T, "Y", None)],
        LEARNERS,
    )

    def assign(key, del_ind, sponsor=1002, contract=20001, priority=1, term=T):
        return (key, sponsor, contract, term, priority, del_ind, "Y", "N", "Manual", datetime(2024, 1, 1))

    assignments = spark.createDataFrame(
        [
            assign(12, None),
            assign(13, "D"),
            assign(22, "X"),
            assign(23, "D"),
            assign(32, None),
            assign(32, None),
            assign(33, "D"),
            assign(34, None),
            assign(41, None),
            assign(42, "D"),
            assign(11, None, sponsor=5, contract=7, priority=2),
            assign(21, "D", sponsor=5, contract=7, priority=4),
            assign(11, None, term="202420"),
        ],
        ASSIGNMENTS,
    )
    return terms, learners, parties, assignments


EXPECTED = {
    11: "insert",
    12: "keep",
    13: "reactivate",
    21: "insert_deleted",
    22: "soft_delete",
    23: "keep",
    31: "ignore",
    32: "soft_delete",
    33: "keep",
    34: "soft_delete",
    35: "ignore",
    41: "orphan",
    42: "keep",
}


def test_plan_covers_every_cell(spark):
    terms, learners, parties, assignments = _tables(spark)
    plan = rs.roster_plan(terms, learners, parties, assignments).collect()
    assert {r.party_key: r.action for r in plan} == EXPECTED
    assert {r.term_code for r in plan} == {T}


def test_strict_plan(spark):
    terms, learners, parties, assignments = _tables(spark)
    plan = {r.party_key: r.action for r in rs.roster_plan(terms, learners, parties, assignments, strict=True).collect()}
    assert plan == {**EXPECTED, 21: "ignore", 41: "soft_delete"}


def test_reconcile_changes_and_is_idempotent(spark):
    terms, learners, parties, assignments = _tables(spark)
    plan = rs.roster_plan(terms, learners, parties, assignments)
    nxt = rs.reconcile_roster(assignments, plan, RUN)
    rows = nxt.collect()
    before = assignments.collect()
    # no input row disappears (as a multiset over the unchanged columns)
    def keys(r):
        return (r.party_key, r.sponsor_key, r.contract_num, r.term_code, r.priority, r.origin)

    assert not Counter(keys(r) for r in before) - Counter(keys(r) for r in rows)
    added = [r for r in rows if r.origin == rs.ROSTER_ORIGIN]
    assert sorted((r.party_key, r.priority, r.del_ind) for r in added) == [(11, 3, None), (21, 5, "D")]
    flags = Counter((r.party_key, r.del_ind) for r in rows if r.sponsor_key == 1002 and r.term_code == T and r.origin != rs.ROSTER_ORIGIN)
    assert flags[(13, None)] == 1 and flags[(22, "D")] == 1 and flags[(32, "D")] == 2 and flags[(34, "D")] == 1
    assert flags[(41, None)] == 1 and flags[(42, "D")] == 1
    # other contracts and other terms are untouched
    assert (11, 5, 7, T, 2, None) in {(r.party_key, r.sponsor_key, r.contract_num, r.term_code, r.priority, r.del_ind) for r in rows}
    assert (11, "202420", None) in {(r.party_key, r.term_code, r.del_ind) for r in rows}
    # a second run changes nothing
    again = rs.reconcile_roster(nxt, rs.roster_plan(terms, learners, parties, nxt), RUN)
    assert Counter(again.collect()) == Counter(rows)


def test_change_set_lists_adds_and_flag_changes(spark):
    terms, learners, parties, assignments = _tables(spark)
    plan = rs.roster_plan(terms, learners, parties, assignments)
    changes = Counter(
        (r.party_key, r.change, r.old_del_ind, r.new_del_ind) for r in rs.roster_change_set(assignments, plan, RUN).collect()
    )
    assert changes == Counter(
        {
            (11, "insert", None, None): 1,
            (21, "insert_deleted", None, "D"): 1,
            (13, "reactivate", "D", None): 1,
            (22, "soft_delete", "X", "D"): 1,
            (32, "soft_delete", None, "D"): 2,
            (34, "soft_delete", None, "D"): 1,
        }
    )


def test_next_priorities(spark):
    _, learners, _, assignments = _tables(spark)
    got = {(r.party_key, r.term_code): r.next_priority for r in rs.next_priorities(learners, assignments).collect()}
    assert got[(11, T)] == 3 and got[(21, T)] == 5 and got[(31, T)] == 1 and got[(11, "202420")] == 2
