"""Runnable transit-pass exports and ledger reports over ``location``.

The exports write their files under ``out`` (by default a fresh folder in
the cluster's shared folder) and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.cards import PASS_PREFIX
from campusflow.operators import pass_history as ph
from campusflow.operators import transit as tr
from campusflow.session import run_dir
from campusflow.sources.sinks import append_history, read_allowlist, read_history, run_id_of, write_allowlist
from campusflow.sources.tables import load_tables

RUN_AS_OF = datetime(2025, 1, 20)


def transit_pass_export(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    as_of: datetime = RUN_AS_OF,
    fee_code: str = tr.TRANSIT_FEE,
    prefix: str = PASS_PREFIX,
    run_ts: datetime | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the pass list of fee payers and log it to the run history.

    The passes are computed once and logged as this run's history
    partition; the allowlist file is then rewritten from that partition, so
    both outputs hold the same rows and the join is not evaluated twice.  A
    retried run overwrites only its own history partition.
    """
    t = load_tables(spark, location)
    out = out or run_dir(spark, "transit_pass_export")
    run_ts = run_ts or as_of
    passes = tr.transit_passes(t["terms"], t["ledger"], t["parties"], t["cards"], as_of, fee_code, prefix)
    append_history(passes, f"{out}/history", run_ts)
    logged = read_history(spark, f"{out}/history").where(F.col("run_id") == run_id_of(run_ts)).select("cardnumber")
    write_allowlist(logged, f"{out}/allowlist", single_file=single_file)
    return read_allowlist(spark, f"{out}/allowlist")


def transit_passes_by_attribute(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    as_of: datetime = RUN_AS_OF,
    attribute: str = tr.TRANSIT_ATTRIBUTE,
    prefix: str = PASS_PREFIX,
    single_file: bool = False,
) -> DataFrame:
    """Export the distinct passes of attribute holders and manually listed IDs."""
    t = load_tables(spark, location)
    out = out or run_dir(spark, "transit_passes_by_attribute")
    passes = tr.transit_passes_by_attribute(
        t["terms"], t["learners"], t["parties"], t["cards"], t["code_values"], as_of, attribute, prefix
    )
    write_allowlist(passes, f"{out}/allowlist", single_file=single_file)
    return read_allowlist(spark, f"{out}/allowlist")


def active_pass_terms(spark: SparkSession, location: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Terms whose transit window contains the run time."""
    return tr.active_pass_terms(load_tables(spark, location)["terms"], as_of)


def active_terms_with_lead(
    spark: SparkSession, location: str, as_of: datetime = RUN_AS_OF, lead_days: int = 8
) -> DataFrame:
    """Terms in session or starting within ``lead_days``, sentinels excluded."""
    return tr.active_terms_with_lead(load_tables(spark, location)["terms"], as_of, lead_days)


def net_fee_payers(
    spark: SparkSession, location: str, as_of: datetime = RUN_AS_OF, fee_code: str = tr.TRANSIT_FEE
) -> DataFrame:
    """Students whose transit fees in an active term net above zero."""
    t = load_tables(spark, location)
    return tr.net_fee_payers(t["ledger"], tr.active_pass_terms(t["terms"], as_of), fee_code)


def ledger_by_active_term(
    spark: SparkSession, location: str, as_of: datetime = RUN_AS_OF, fee_code: str = tr.TRANSIT_FEE
) -> DataFrame:
    """Fee nets scaled by the number of active terms."""
    t = load_tables(spark, location)
    return tr.ledger_by_active_term(t["ledger"], tr.active_pass_terms(t["terms"], as_of), fee_code)


def pass_numbers(spark: SparkSession, location: str, prefix: str = PASS_PREFIX) -> DataFrame:
    """Pass number of every card issue under the current and the older rule."""
    return tr.pass_numbers(load_tables(spark, location)["cards"], prefix)


def card_holder_ids(spark: SparkSession, location: str) -> DataFrame:
    """Public ID rebuilt from each card and the party it points to."""
    t = load_tables(spark, location)
    return tr.card_holder_ids(t["cards"], t["parties"])


def unmatched_cards(spark: SparkSession, location: str) -> DataFrame:
    """Card issues whose number matches no party's ID digits."""
    t = load_tables(spark, location)
    return tr.unmatched_cards(t["cards"], t["parties"])


def fee_payers_by_term(spark: SparkSession, location: str, fee_code: str = tr.TRANSIT_FEE) -> DataFrame:
    """Per term, the number of students with a positive, zero or negative fee net."""
    return tr.fee_payers_by_term(load_tables(spark, location)["ledger"], fee_code)


def student_term_balances(spark: SparkSession, location: str) -> DataFrame:
    """Balance, charges and credits per student and term."""
    return tr.student_term_balances(load_tables(spark, location)["ledger"])


def running_fee_balance(spark: SparkSession, location: str, fee_code: str = tr.TRANSIT_FEE) -> DataFrame:
    """Running transit fee balance after every fee transaction."""
    return tr.running_fee_balance(load_tables(spark, location)["ledger"], fee_code)


def ledger_duplicate_rows(spark: SparkSession, location: str) -> DataFrame:
    """Ledger rows loaded more than once, with their copies."""
    return tr.ledger_duplicate_rows(load_tables(spark, location)["ledger"])


def approx_distinct_students_by_term(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct students with ledger activity per term."""
    return tr.approx_distinct_students_by_term(load_tables(spark, location)["ledger"])


def ledger_late_posts(spark: SparkSession, location: str, grace_days: int = 0) -> DataFrame:
    """Ledger rows posted after their term ended."""
    t = load_tables(spark, location)
    return tr.ledger_late_posts(t["ledger"], t["terms"], grace_days)


def transit_pass_history_runs(spark: SparkSession, location: str) -> DataFrame:
    """Passes that each past export run logged."""
    return ph.history_runs(load_tables(spark, location)["pass_history"])


def transit_pass_validity(spark: SparkSession, location: str) -> DataFrame:
    """Unbroken stretches of runs that listed each pass, and the run that revoked it."""
    return ph.pass_validity(load_tables(spark, location)["pass_history"])


def transit_pass_audit(
    spark: SparkSession, location: str, fee_code: str = tr.TRANSIT_FEE, prefix: str = PASS_PREFIX
) -> DataFrame:
    """Passes that past runs missed, or sent without a paid fee."""
    t = load_tables(spark, location)
    return ph.pass_audit(t["pass_history"], t["terms"], t["ledger"], t["parties"], t["cards"], fee_code, prefix)
