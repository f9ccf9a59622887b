"""Runnable accounts-payable reports over the tables under ``location``.

Each job takes ``(spark, location)`` plus keyword parameters whose defaults
are the business defaults (the 2024 reporting period), and returns a lazy
DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import payables as ap
from campusflow.operators import payment_audit as pa
from campusflow.sources.tables import load_tables

PERIOD_FROM = datetime(2024, 1, 1)
PERIOD_TO = datetime(2024, 12, 31)


def check_register(
    spark: SparkSession,
    location: str,
    d_from: datetime = PERIOD_FROM,
    d_to: datetime = PERIOD_TO,
    count_once: bool = False,
) -> DataFrame:
    """Register of paid invoice lines for the period, in print order."""
    t = load_tables(spark, location)
    return ap.check_register(
        t["checks"], t["invoice_payments"], t["invoice_lines"], t["code_values"], t["parties"], d_from, d_to, count_once
    )


def check_register_count_once(
    spark: SparkSession, location: str, d_from: datetime = PERIOD_FROM, d_to: datetime = PERIOD_TO
) -> DataFrame:
    """The register with each invoice counted once per fund label in the check subtotal."""
    return check_register(spark, location, d_from, d_to, count_once=True)


def register_bank_gap(
    spark: SparkSession, location: str, d_from: datetime = PERIOD_FROM, d_to: datetime = PERIOD_TO
) -> DataFrame:
    """Per bank: register line total next to the bank's live-check total, with voids and the gap."""
    t = load_tables(spark, location)
    rows = ap.register_rows(
        t["checks"], t["invoice_payments"], t["invoice_lines"], t["code_values"], t["parties"], d_from, d_to
    )
    return ap.register_bank_gap(rows)


def bank_payout_totals(
    spark: SparkSession, location: str, d_from: datetime = PERIOD_FROM, d_to: datetime = PERIOD_TO
) -> DataFrame:
    """Sum and count of live checks in the period per known bank account."""
    t = load_tables(spark, location)
    return ap.bank_totals(t["checks"], t["code_values"], d_from, d_to)


def fund_check_totals(spark: SparkSession, location: str, count_once: bool = False) -> DataFrame:
    """Net amount per fund label and check, an invoice counted once per accounting line."""
    t = load_tables(spark, location)
    return ap.fund_check_totals(t["invoice_payments"], t["invoice_lines"], count_once)


def fund_check_totals_count_once(spark: SparkSession, location: str) -> DataFrame:
    """Net amount per fund label and check, each distinct payment row once per label."""
    return fund_check_totals(spark, location, count_once=True)


def fund_labels(spark: SparkSession, location: str) -> DataFrame:
    """Fund group label of every invoice line."""
    return ap.fund_labels(load_tables(spark, location)["invoice_lines"])


def invoice_line_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Signed paid amount of every (payment row, invoice line) pair."""
    t = load_tables(spark, location)
    return ap.invoice_line_amounts(t["invoice_payments"], t["invoice_lines"])


def payee_display_names(spark: SparkSession, location: str) -> DataFrame:
    """Payee name shown per invoice line, with student refunds masked."""
    t = load_tables(spark, location)
    return ap.payee_display_names(t["invoice_payments"], t["invoice_lines"], t["parties"])


def title_case_text(spark: SparkSession, location: str) -> DataFrame:
    """Invoice line descriptions title-cased word by word."""
    return ap.titled_descriptions(load_tables(spark, location)["invoice_lines"])


def void_checks(spark: SparkSession, location: str) -> DataFrame:
    """Voided checks with their payment-row count and days to void."""
    t = load_tables(spark, location)
    return ap.void_checks(t["checks"], t["invoice_payments"])


def monthly_fund_spend(spark: SparkSession, location: str) -> DataFrame:
    """Paid line amounts and line counts per month and fund label over live checks."""
    t = load_tables(spark, location)
    return ap.monthly_fund_spend(t["checks"], t["invoice_payments"], t["invoice_lines"])


def payee_fund_spend(spark: SparkSession, location: str) -> DataFrame:
    """Paid line amounts per year, fund label and payee over live checks."""
    t = load_tables(spark, location)
    return ap.payee_fund_spend(t["checks"], t["invoice_payments"], t["invoice_lines"])


def approx_distinct_payees_by_fund(spark: SparkSession, location: str) -> DataFrame:
    """Approximate number of distinct payees per fund label."""
    t = load_tables(spark, location)
    return ap.approx_distinct_payees_by_fund(t["invoice_payments"], t["invoice_lines"])


def check_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile check amount per bank."""
    return ap.check_amount_quantiles(load_tables(spark, location)["checks"])


def reused_check_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Check numbers carried by more than one check row."""
    return ap.reused_check_numbers(load_tables(spark, location)["checks"])


def unmatched_invoice_payments(spark: SparkSession, location: str) -> DataFrame:
    """Payment rows with no check, no invoice lines, or neither."""
    t = load_tables(spark, location)
    return ap.unmatched_invoice_payments(t["invoice_payments"], t["checks"], t["invoice_lines"])


def payment_method_totals(spark: SparkSession, location: str) -> DataFrame:
    """Yearly count and amount of live checks per payment method and bank."""
    return ap.payment_method_totals(load_tables(spark, location)["checks"])


def top_vendors_by_year(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The ``k`` payees paid most per year."""
    t = load_tables(spark, location)
    return ap.top_payees_by_year(t["checks"], t["invoice_payments"], k)


def money_mask_text(spark: SparkSession, location: str) -> DataFrame:
    """Every check amount as fixed-width mask text."""
    return ap.money_mask_text(load_tables(spark, location)["checks"])


def check_invoice_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Checks whose amount disagrees with their invoices' net total."""
    t = load_tables(spark, location)
    return ap.check_invoice_mismatch(t["checks"], t["invoice_payments"])


def one_time_payee_variants(spark: SparkSession, location: str) -> DataFrame:
    """Spellings of one-time payee names that collapse to the same name."""
    return ap.one_time_payee_variants(load_tables(spark, location)["invoice_payments"])


def duplicate_payment_audit(spark: SparkSession, location: str, days: int = pa.REPEAT_DAYS) -> DataFrame:
    """Pairs of live payments that probably paid the same debt twice."""
    t = load_tables(spark, location)
    return pa.duplicate_payments(t["invoice_payments"], t["checks"], days)


def vendor_tax_totals(spark: SparkSession, location: str, year: int = 2024, threshold: float | str = "600.00") -> DataFrame:
    """Payments per taxpayer in a calendar year, at or above the reporting threshold."""
    t = load_tables(spark, location)
    return pa.taxpayer_totals(t["invoice_payments"], t["checks"], t["parties"], year, threshold)
