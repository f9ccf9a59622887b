"""Sponsored-contract roster reconciliation.

For one sponsor contract, every dual-enrolment learner of a listed high
school should hold a live assignment in each term that is open for
registration and defines the contract; everyone else's assignments of that
contract are soft-deleted.  Instead of looping over terms and students, the
whole reconciliation is one plan: learners full-outer-joined with the
contract's assignment state per (student, term), then an action per key.

Action table (learner in the term vs. state of the contract's rows):

=============================  ==============  ===========  ==========
learner                        no assignment   live         deleted
=============================  ==============  ===========  ==========
type Y, listed school          insert          keep         reactivate
type Y, no school on file      insert_deleted  soft_delete  keep
other or no type, or unlisted  ignore          soft_delete  keep
no learner row                 (no row)        orphan       keep
=============================  ==============  ===========  ==========

A learner with no school on file is added and removed on every run, so the
next state holds a deleted row.  ``strict`` turns that into ``ignore`` and
soft-deletes orphans (live assignments with no learner row in the term).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.operators.common import ts

# Defaults of the one contract the roster job manages.
SPONSOR_KEY = 1002
CONTRACT_NUM = 20001
# High schools whose dual-enrolment students belong on the contract.
LISTED_SCHOOLS: tuple[str, ...] = ("700101", "700102", "700103", "700104", "70015")
ROSTER_ORIGIN = "A-G Automation"
DELETED = "D"
DUAL_ENROLMENT = "Y"

KEY = ["party_key", "term_code"]
ASSIGNMENT_COLUMNS = (
    "party_key",
    "sponsor_key",
    "contract_num",
    "term_code",
    "priority",
    "del_ind",
    "auth_ind",
    "roll_ind",
    "origin",
    "activity_ts",
)


def is_live(del_ind: Column) -> Column:
    """Any flag other than 'D' is live, NULL included."""
    return ~del_ind.eqNullSafe(DELETED)


def of_contract(sponsor_key: int, contract_num: int) -> Column:
    return (F.col("sponsor_key") == sponsor_key) & (F.col("contract_num") == contract_num)


def open_contract_terms(terms: DataFrame, sponsor_key: int = SPONSOR_KEY, contract_num: int = CONTRACT_NUM) -> DataFrame:
    """Terms open for registration ('Y' exactly) that define the contract."""
    defined = F.exists(
        F.col("contracts"), lambda c: (c["sponsor_key"] == sponsor_key) & (c["contract_num"] == contract_num)
    )
    return terms.where((F.col("reg_allowed") == "Y") & defined).select("term_code")


def _learners_in(learners: DataFrame, open_terms: DataFrame) -> DataFrame:
    return learners.select("party_key", "term_code", "student_type").join(open_terms, "term_code", "left_semi").distinct()


def _with_school(df: DataFrame, parties: DataFrame, schools: Sequence[str]) -> DataFrame:
    return df.join(parties.select("party_key", "school_code"), "party_key", "left").withColumn(
        "listed", F.col("school_code").isin(list(schools))
    )


def roster_candidates(
    terms: DataFrame,
    learners: DataFrame,
    parties: DataFrame,
    sponsor_key: int = SPONSOR_KEY,
    contract_num: int = CONTRACT_NUM,
    schools: Sequence[str] = LISTED_SCHOOLS,
) -> DataFrame:
    """Dual-enrolment learners of open contract terms, with school and whether it is listed."""
    open_terms = open_contract_terms(terms, sponsor_key, contract_num)
    learners_y = _learners_in(learners, open_terms).where(F.col("student_type") == DUAL_ENROLMENT)
    return _with_school(learners_y, parties, schools).select("party_key", "term_code", "school_code", "listed")


def contract_assignment_keys(assignments: DataFrame, sponsor_key: int, contract_num: int) -> DataFrame:
    return assignments.where(of_contract(sponsor_key, contract_num)).select(*KEY).distinct()


def unassigned_candidates(
    candidates: DataFrame, assignments: DataFrame, sponsor_key: int = SPONSOR_KEY, contract_num: int = CONTRACT_NUM
) -> DataFrame:
    """Candidates with no row of the contract at all, live or deleted."""
    return candidates.join(contract_assignment_keys(assignments, sponsor_key, contract_num), KEY, "left_anti")


def null_school_candidates(
    candidates: DataFrame, assignments: DataFrame, sponsor_key: int = SPONSOR_KEY, contract_num: int = CONTRACT_NUM
) -> DataFrame:
    keys = contract_assignment_keys(assignments, sponsor_key, contract_num).withColumn("_has", F.lit(True))
    return (
        candidates.where(F.col("school_code").isNull())
        .join(keys, KEY, "left")
        .select(*KEY, F.coalesce(F.col("_has"), F.lit(False)).alias("has_assignment"))
    )


def next_priorities(keys: DataFrame, assignments: DataFrame) -> DataFrame:
    """1 + the highest priority the student holds in the term over every
    contract, deleted rows included; 1 when there is none."""
    top = assignments.groupBy(*KEY).agg(F.max("priority").alias("_top"))
    return (
        keys.select(*KEY)
        .distinct()
        .join(top, KEY, "left")
        .select(*KEY, (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("int").alias("next_priority"))
    )


def roster_plan(
    terms: DataFrame,
    learners: DataFrame,
    parties: DataFrame,
    assignments: DataFrame,
    sponsor_key: int = SPONSOR_KEY,
    contract_num: int = CONTRACT_NUM,
    schools: Sequence[str] = LISTED_SCHOOLS,
    strict: bool = False,
) -> DataFrame:
    """One action per (party_key, term_code) in an open contract term."""
    open_terms = open_contract_terms(terms, sponsor_key, contract_num)
    learner = _with_school(_learners_in(learners, open_terms), parties, schools).select(
        *KEY,
        F.when(F.col("student_type") != DUAL_ENROLMENT, F.lit("other"))
        .when(F.col("student_type").isNull(), F.lit("other"))
        .when(F.col("school_code").isNull(), F.lit("no_school"))
        .when(F.col("listed"), F.lit("listed"))
        .otherwise(F.lit("other"))
        .alias("_kind"),
    )
    state = (
        assignments.where(of_contract(sponsor_key, contract_num))
        .join(open_terms, "term_code", "left_semi")
        .groupBy(*KEY)
        .agg(F.max(is_live(F.col("del_ind")).cast("int")).alias("_live"))
        .select(*KEY, F.when(F.col("_live") == 1, F.lit("live")).otherwise(F.lit("deleted")).alias("_state"))
    )
    kind, st = F.col("_kind"), F.col("_state")
    action = (
        F.when(kind.isNull() & (st == "live"), F.lit("soft_delete" if strict else "orphan"))
        .when(kind.isNull(), F.lit("keep"))
        .when(kind == "listed", F.when(st.isNull(), "insert").when(st == "live", "keep").otherwise("reactivate"))
        .when(
            kind == "no_school",
            F.when(st.isNull(), "ignore" if strict else "insert_deleted").when(st == "live", "soft_delete").otherwise("keep"),
        )
        .otherwise(F.when(st.isNull(), "ignore").when(st == "live", "soft_delete").otherwise("keep"))
    )
    return learner.join(state, KEY, "full_outer").select(*KEY, action.alias("action"))


def _reconciliation(
    assignments: DataFrame,
    plan: DataFrame,
    sponsor_key: int,
    contract_num: int,
    run_ts: datetime,
    origin: str,
) -> tuple[DataFrame, DataFrame]:
    """(changed input rows with old and new flags, added rows)."""
    acts = plan.where(F.col("action").isin("soft_delete", "reactivate")).select(*KEY, F.col("action").alias("_act"))
    act = F.when(of_contract(sponsor_key, contract_num), F.col("_act"))
    new_flag = (
        F.when((act == "soft_delete") & is_live(F.col("del_ind")), F.lit(DELETED))
        .when(act == "reactivate", F.lit(None).cast("string"))
        .otherwise(F.col("del_ind"))
    )
    updated = assignments.join(acts, KEY, "left").select(
        *[c for c in ASSIGNMENT_COLUMNS if c != "del_ind"],
        F.col("del_ind").alias("_old_del_ind"),
        new_flag.alias("del_ind"),
        act.alias("_act"),
    )
    adds = plan.where(F.col("action").isin("insert", "insert_deleted"))
    adds = next_priorities(adds, assignments).join(adds, KEY).select(
        "party_key",
        F.lit(sponsor_key).cast("bigint").alias("sponsor_key"),
        F.lit(contract_num).cast("bigint").alias("contract_num"),
        "term_code",
        F.col("next_priority").alias("priority"),
        F.when(F.col("action") == "insert_deleted", F.lit(DELETED)).otherwise(F.lit(None).cast("string")).alias("del_ind"),
        F.lit("Y").alias("auth_ind"),
        F.lit("N").alias("roll_ind"),
        F.lit(origin).alias("origin"),
        ts(run_ts).alias("activity_ts"),
        F.col("action").alias("_act"),
    )
    return updated, adds


def reconcile_roster(
    assignments: DataFrame,
    plan: DataFrame,
    run_ts: datetime,
    sponsor_key: int = SPONSOR_KEY,
    contract_num: int = CONTRACT_NUM,
    origin: str = ROSTER_ORIGIN,
) -> DataFrame:
    """Next assignments: every input row, changed where the plan says, plus new rows.

    Soft-delete marks the contract's live rows 'D'; reactivate clears the
    flag; insert adds one row at the next free priority.  Nothing is
    removed, other contracts and terms pass through, and reconciling the
    result again changes nothing.
    """
    updated, adds = _reconciliation(assignments, plan, sponsor_key, contract_num, run_ts, origin)
    return updated.select(*ASSIGNMENT_COLUMNS).unionByName(adds.select(*ASSIGNMENT_COLUMNS))


def roster_change_set(
    assignments: DataFrame,
    plan: DataFrame,
    run_ts: datetime,
    sponsor_key: int = SPONSOR_KEY,
    contract_num: int = CONTRACT_NUM,
    origin: str = ROSTER_ORIGIN,
) -> DataFrame:
    """Rows a reconciliation adds or whose deletion flag it changes."""
    updated, adds = _reconciliation(assignments, plan, sponsor_key, contract_num, run_ts, origin)
    changed = updated.where(~F.col("_old_del_ind").eqNullSafe(F.col("del_ind"))).select(
        *KEY,
        "priority",
        F.col("_act").alias("change"),
        F.col("_old_del_ind").alias("old_del_ind"),
        F.col("del_ind").alias("new_del_ind"),
    )
    added = adds.select(
        *KEY,
        "priority",
        F.col("_act").alias("change"),
        F.lit(None).cast("string").alias("old_del_ind"),
        F.col("del_ind").alias("new_del_ind"),
    )
    return changed.unionByName(added)


def assignment_priority_conflicts(assignments: DataFrame) -> DataFrame:
    """(student, term, priority) with two or more live rows, repeats counted."""
    return (
        assignments.where(is_live(F.col("del_ind")))
        .groupBy("party_key", "term_code", "priority")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("sponsor_key", "contract_num").alias("contracts"),
        )
        .where(F.col("rows") >= 2)
    )
