"""Runnable reports on student accounts, enrolment and what sponsors pay."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import enrolment as en
from campusflow.operators import receivables as rc
from campusflow.operators import roster as rs
from campusflow.session import run_dir
from campusflow.sources.sinks import write_snapshot
from campusflow.sources.tables import load_tables

AS_OF = datetime(2025, 1, 20)


def student_receivables_aging(spark: SparkSession, location: str, as_of: datetime = AS_OF) -> DataFrame:
    """Unpaid charges per student by age, after credits paid the oldest first."""
    return rc.receivables_aging(load_tables(spark, location)["ledger"], as_of)


def sponsor_billing(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Bill each student's charges of a term to one sponsor contract.

    Writes the bill lines and, summed from them, each contract's total per term
    to ``{out}/lines`` and ``{out}/totals``.  Returns the lines.
    """
    t = load_tables(spark, location)
    out = out or run_dir(spark, "sponsor_billing")
    write_snapshot(rc.sponsor_bill_lines(t["assignments"], t["ledger"]), f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    write_snapshot(rc.sponsor_bill_totals(lines), f"{out}/totals")
    return lines


def roster_assignment_history(spark: SparkSession, location: str) -> DataFrame:
    """Every change of a student's contract between reconciliation snapshots."""
    return en.assignment_history(load_tables(spark, location)["assignment_snapshots"])


def roster_without_registration(
    spark: SparkSession, location: str, sponsor_key: int = rs.SPONSOR_KEY, contract_num: int = rs.CONTRACT_NUM
) -> DataFrame:
    """Students whom the contract covers in an open term without a registered course."""
    t = load_tables(spark, location)
    return en.without_registration(t["terms"], t["assignments"], t["registration_events"], sponsor_key, contract_num)


def dual_enrolment_outcomes(
    spark: SparkSession, location: str, sponsor_key: int = rs.SPONSOR_KEY, contract_num: int = rs.CONTRACT_NUM
) -> DataFrame:
    """How many dual-enrolment students enrol as regular students later, per school."""
    t = load_tables(spark, location)
    return en.dual_enrolment_outcomes(t["learners"], t["parties"], t["assignments"], sponsor_key, contract_num)


def enrolment_pace(spark: SparkSession, location: str) -> DataFrame:
    """Seats taken at the end of each day before and during a term."""
    t = load_tables(spark, location)
    return en.enrolment_pace(t["registration_events"], t["terms"])
