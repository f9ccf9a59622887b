"""Properties of the roster reconciliation on random small tables, and fee laws."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from campusflow.operators import roster as rs
from campusflow.plans import transit
from campusflow.sources.schemas import ASSIGNMENTS, LEARNERS, PARTIES, TERMS
from tests.conftest import data_dir

RUN = datetime(2025, 1, 20)
TERM_CODES = ("202510", "202520")
KEYS = st.integers(min_value=1, max_value=6)

learner_rows = st.lists(
    st.tuples(KEYS, st.sampled_from(TERM_CODES), st.sampled_from(["Y", "N", None])), max_size=10, unique_by=lambda r: r[:2]
)
party_rows = st.lists(st.tuples(KEYS, st.sampled_from(["700101", "70015", "999999", None])), max_size=6, unique_by=lambda r: r[0])
assignment_rows = st.lists(
    st.tuples(
        KEYS,
        st.sampled_from([(1002, 20001), (1002, 20001), (5, 7)]),
        st.sampled_from(TERM_CODES),
        st.integers(min_value=1, max_value=3),
        st.sampled_from(["D", None, "X"]),
    ),
    max_size=10,
)


def _frames(spark, learners, parties, assignments):
    terms = spark.createDataFrame(
        [
            ("202510", "Spring", datetime(2025, 1, 1), datetime(2025, 5, 1), "Y", None, None, [(1002, 20001)]),
            ("202520", "Summer", datetime(2025, 6, 1), datetime(2025, 8, 1), "N", None, None, [(1002, 20001)]),
        ],
        TERMS,
    )
    lrn = spark.createDataFrame([(k, t, ty, None) for k, t, ty in learners], LEARNERS)
    pty = spark.createDataFrame([(k, f"K{k:08d}", "P", None, None, None, sc, None, None, None) for k, sc in parties], PARTIES)
    asg = spark.createDataFrame(
        [(k, s, c, t, p, d, "Y", "N", "Manual", datetime(2024, 1, 1)) for k, (s, c), t, p, d in assignments], ASSIGNMENTS
    )
    return terms, lrn, pty, asg


@settings(max_examples=6, deadline=None)
@given(learner_rows, party_rows, assignment_rows)
def test_reconcile_is_idempotent_and_keeps_rows(spark, learners, parties, assignments):
    terms, lrn, pty, asg = _frames(spark, learners, parties, assignments)
    nxt = rs.reconcile_roster(asg, rs.roster_plan(terms, lrn, pty, asg), RUN)
    before, after = asg.collect(), nxt.collect()

    def identity(r):
        return (r.party_key, r.sponsor_key, r.contract_num, r.term_code, r.priority, r.origin, r.activity_ts)

    assert not Counter(identity(r) for r in before) - Counter(identity(r) for r in after)
    untouched = [r for r in before if (r.sponsor_key, r.contract_num) != (1002, 20001) or r.term_code != "202510"]
    assert not Counter(untouched) - Counter(after)
    again = rs.reconcile_roster(nxt, rs.roster_plan(terms, lrn, pty, nxt), RUN)
    assert Counter(again.collect()) == Counter(after)


def test_scaled_fee_nets_pick_the_same_payers(spark):
    location = data_dir("sf0.01")
    scaled = {(r.party_key, r.term_code) for r in transit.ledger_by_active_term(spark, location).collect() if r.positive}
    plain = {(r.party_key, r.term_code) for r in transit.net_fee_payers(spark, location).collect()}
    assert scaled == plain


node_rows = st.lists(
    st.tuples(
        st.sampled_from(["account", "course"]),
        st.one_of(st.none(), st.integers(min_value=1, max_value=14)),
        st.sampled_from(["Math", "Manually-Created Courses", "DemoShell DemoShell x", None, "Arts"]),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=6, deadline=None)
@given(node_rows)
def test_consolidation_keeps_courses_and_protected_accounts(spark, rows):
    from campusflow.operators import hierarchy as hy
    from campusflow.sources.schemas import LMS_NODES

    nodes = [(1, "account", None, "Root", "active")] + [
        (i + 2, kind, parent, name, "active") for i, (kind, parent, name) in enumerate(rows)
    ]
    df = spark.createDataFrame(nodes, LMS_NODES)
    removable = hy.removable_accounts(df)
    nxt, log = hy.consolidate(df, hy.courses_to_move(df, removable), removable)
    after = {r.node_id: r for r in nxt.collect()}
    dropped = {r.id for r in log.collect() if r.entity == "account" and r.status == "done"}
    assert sum(1 for n in nodes if n[1] == "course") == sum(1 for r in after.values() if r.node_type == "course")
    assert all(r.parent_id not in dropped for r in after.values())
    protected = [n for n in nodes if n[1] == "account" and n[3] and ("Manually-Created Courses" in n[3] or "DemoShell DemoShell" in n[3])]
    assert all(after[n[0]].parent_id == n[2] for n in protected)
