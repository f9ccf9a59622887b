"""Runnable roster jobs for one sponsor contract over ``location``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import roster as rs
from campusflow.session import run_dir
from campusflow.sources.schemas import ASSIGNMENTS
from campusflow.sources.sinks import write_snapshot
from campusflow.sources.tables import Tables, load_tables

RUN_TS = datetime(2025, 1, 20)


def _plan(t: Tables, sponsor_key: int, contract_num: int, schools: Sequence[str], strict: bool = False) -> DataFrame:
    return rs.roster_plan(t["terms"], t["learners"], t["parties"], t["assignments"], sponsor_key, contract_num, schools, strict)


def reconcile_roster(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    sponsor_key: int = rs.SPONSOR_KEY,
    contract_num: int = rs.CONTRACT_NUM,
    schools: Sequence[str] = rs.LISTED_SCHOOLS,
    run_ts: datetime = RUN_TS,
    strict: bool = False,
) -> DataFrame:
    """Reconcile the contract's roster and write the next assignments snapshot.

    ``strict`` applies the corrected rules: learners without a school on
    file are ignored and live assignments without a learner row are
    soft-deleted.

    The plan is written first and the next snapshot is derived from the
    written plan, so both outputs agree; the snapshot goes to a new folder
    next to it, never over the input table.  Returns the snapshot.
    """
    t = load_tables(spark, location)
    out = out or run_dir(spark, "reconcile_roster")
    write_snapshot(_plan(t, sponsor_key, contract_num, schools, strict), f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    nxt = rs.reconcile_roster(t["assignments"], plan, run_ts, sponsor_key, contract_num)
    write_snapshot(nxt, f"{out}/assignments")
    return spark.read.schema(ASSIGNMENTS).parquet(f"{out}/assignments")


def roster_plan(
    spark: SparkSession,
    location: str,
    sponsor_key: int = rs.SPONSOR_KEY,
    contract_num: int = rs.CONTRACT_NUM,
    schools: Sequence[str] = rs.LISTED_SCHOOLS,
) -> DataFrame:
    """One reconciliation action per student and open contract term."""
    return _plan(load_tables(spark, location), sponsor_key, contract_num, schools)


def roster_plan_strict(
    spark: SparkSession,
    location: str,
    sponsor_key: int = rs.SPONSOR_KEY,
    contract_num: int = rs.CONTRACT_NUM,
    schools: Sequence[str] = rs.LISTED_SCHOOLS,
) -> DataFrame:
    """The roster plan with null-school learners ignored and orphans soft-deleted."""
    return _plan(load_tables(spark, location), sponsor_key, contract_num, schools, strict=True)


def roster_change_set(
    spark: SparkSession,
    location: str,
    sponsor_key: int = rs.SPONSOR_KEY,
    contract_num: int = rs.CONTRACT_NUM,
    schools: Sequence[str] = rs.LISTED_SCHOOLS,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Rows a reconciliation adds or whose deletion flag it changes."""
    t = load_tables(spark, location)
    plan = _plan(t, sponsor_key, contract_num, schools)
    return rs.roster_change_set(t["assignments"], plan, run_ts, sponsor_key, contract_num)


def open_contract_terms(
    spark: SparkSession, location: str, sponsor_key: int = rs.SPONSOR_KEY, contract_num: int = rs.CONTRACT_NUM
) -> DataFrame:
    """Terms open for registration that define the contract."""
    return rs.open_contract_terms(load_tables(spark, location)["terms"], sponsor_key, contract_num)


def roster_candidates(
    spark: SparkSession,
    location: str,
    sponsor_key: int = rs.SPONSOR_KEY,
    contract_num: int = rs.CONTRACT_NUM,
    schools: Sequence[str] = rs.LISTED_SCHOOLS,
) -> DataFrame:
    """Dual-enrolment learners of open contract terms with their school."""
    t = load_tables(spark, location)
    return rs.roster_candidates(t["terms"], t["learners"], t["parties"], sponsor_key, contract_num, schools)


def unassigned_candidates(
    spark: SparkSession,
    location: str,
    sponsor_key: int = rs.SPONSOR_KEY,
    contract_num: int = rs.CONTRACT_NUM,
    schools: Sequence[str] = rs.LISTED_SCHOOLS,
) -> DataFrame:
    """Roster candidates with no row of the contract at all."""
    t = load_tables(spark, location)
    cands = rs.roster_candidates(t["terms"], t["learners"], t["parties"], sponsor_key, contract_num, schools)
    return rs.unassigned_candidates(cands, t["assignments"], sponsor_key, contract_num)


def roster_null_school_students(
    spark: SparkSession,
    location: str,
    sponsor_key: int = rs.SPONSOR_KEY,
    contract_num: int = rs.CONTRACT_NUM,
    schools: Sequence[str] = rs.LISTED_SCHOOLS,
) -> DataFrame:
    """Candidates without a school on file and whether they hold a contract row."""
    t = load_tables(spark, location)
    cands = rs.roster_candidates(t["terms"], t["learners"], t["parties"], sponsor_key, contract_num, schools)
    return rs.null_school_candidates(cands, t["assignments"], sponsor_key, contract_num)


def next_priorities(spark: SparkSession, location: str) -> DataFrame:
    """Priority a new assignment would get for every learner and term."""
    t = load_tables(spark, location)
    return rs.next_priorities(t["learners"], t["assignments"])


def assignment_priority_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Students with two or more live assignments at one priority in a term."""
    return rs.assignment_priority_conflicts(load_tables(spark, location)["assignments"])
