"""Runnable vendor reports over the tables under ``location``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import vendor_matching as vm
from campusflow.operators import vendors as vd
from campusflow.sources.tables import load_tables

SPEND_FROM = datetime(2023, 1, 1)
SPEND_TO = datetime(2023, 12, 31)
LEGACY_FROM = datetime(2023, 1, 1)
LEGACY_TO = datetime(2024, 12, 31)
ADDRESS_AS_OF = datetime(2025, 1, 1)


def vendor_spend(
    spark: SparkSession,
    location: str,
    d_from: datetime = SPEND_FROM,
    d_to: datetime = SPEND_TO,
    count_once: bool = False,
) -> DataFrame:
    """Spend per vendor profile with methods, last payment and contacts."""
    t = load_tables(spark, location)
    return vd.vendor_spend(t["checks"], t["invoice_payments"], t["parties"], t["code_values"], d_from, d_to, count_once)


def vendor_spend_count_once(
    spark: SparkSession, location: str, d_from: datetime = SPEND_FROM, d_to: datetime = SPEND_TO
) -> DataFrame:
    """Vendor spend counting each check once per profile group."""
    return vendor_spend(spark, location, d_from, d_to, count_once=True)


def vendor_spend_legacy(
    spark: SparkSession,
    location: str,
    d_from: datetime = LEGACY_FROM,
    d_to: datetime = LEGACY_TO,
    as_of: datetime = ADDRESS_AS_OF,
) -> DataFrame:
    """The older vendor spend report: as-of address, numeric totals, 2023-2024."""
    t = load_tables(spark, location)
    return vd.vendor_spend_legacy(t["checks"], t["invoice_payments"], t["parties"], d_from, d_to, as_of)


def vendor_payment_methods(spark: SparkSession, location: str) -> DataFrame:
    """Payment methods and payment count per payee over live checks."""
    t = load_tables(spark, location)
    return vd.vendor_payment_methods(t["checks"], t["invoice_payments"])


def preferred_emails(spark: SparkSession, location: str) -> DataFrame:
    """One preferred email per party."""
    return vd.preferred_emails(load_tables(spark, location)["parties"])


def addresses_as_of(spark: SparkSession, location: str, as_of: datetime = ADDRESS_AS_OF) -> DataFrame:
    """At most one best active address per party on a date."""
    return vd.addresses_as_of(load_tables(spark, location)["parties"], as_of)


def vendor_contact_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Contact sheet per vendor profile."""
    t = load_tables(spark, location)
    return vd.vendor_contact_sheet(t["parties"], t["code_values"])


def vendor_phone_lines(spark: SparkSession, location: str) -> DataFrame:
    """Phone line text per vendor profile."""
    return vd.vendor_phone_lines(load_tables(spark, location)["parties"])


def duplicate_vendors(spark: SparkSession, location: str) -> DataFrame:
    """Registered vendors that are probably one and the same, in groups."""
    return vm.duplicate_vendors(load_tables(spark, location)["parties"])


def one_time_payee_vendor_matches(spark: SparkSession, location: str, percent: int = vm.NAME_DISTANCE) -> DataFrame:
    """One-time payees with the registered vendors whose names are almost theirs."""
    t = load_tables(spark, location)
    return vm.payee_vendor_matches(t["invoice_payments"], t["parties"], percent)
