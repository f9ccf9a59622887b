"""Vendor spend and vendor contact details.

Party lookups that a row-at-a-time report would call per row (preferred
email, best address on a date) are computed once per party with array
functions over the party's own nested lists - no shuffle - and joined in.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.rules import DEFAULT_PAYMENT_TERMS, normalized_country, payment_method
from campusflow.functions.text import money_mask, phone_line, title_case
from campusflow.operators.common import MONEY_SUM, distinct_joined, money_sum, null_string, ts
from campusflow.operators.payables import in_period, live_checks

# Email types in order of preference.
EMAIL_PRIORITY: tuple[str, ...] = ("VNDP", "WORK", "INST", "PERS")


def _email_rank(email_type: Column) -> Column:
    expr = None
    for rank, code in enumerate(EMAIL_PRIORITY):
        expr = F.when(email_type == code, F.lit(rank)) if expr is None else expr.when(email_type == code, F.lit(rank))
    return expr


def preferred_email(emails: Column, priority: tuple[str, ...] = EMAIL_PRIORITY) -> Column:
    """Struct (rank, email, email_type) of the preferred email in a party's list.

    The first listed type present wins, then the smallest address of that
    type; types match exactly and the stored text is kept.  Computed within
    the party's own row, so no shuffle is needed.
    """
    usable = F.filter(emails, lambda e: e["email"].isNotNull() & e["email_type"].isin(list(priority)))
    return F.array_min(
        F.transform(
            usable,
            lambda e: F.struct(
                _email_rank(e["email_type"]).alias("rank"), e["email"].alias("email"), e["email_type"].alias("email_type")
            ),
        )
    )


def preferred_emails(parties: DataFrame, priority: tuple[str, ...] = EMAIL_PRIORITY) -> DataFrame:
    """One email per party that has a usable one."""
    return (
        parties.select("party_key", preferred_email(F.col("emails"), priority).alias("_best"))
        .where(F.col("_best").isNotNull())
        .select("party_key", F.col("_best.email_type").alias("email_type"), F.col("_best.email").alias("email"))
    )


ADDRESS_COLUMNS = ("address_id", "type_rank", "line1", "line2", "city", "postal_code", "state_code", "country")


def address_as_of(addresses: Column, as_of: datetime) -> Column:
    """The party's address in force on ``as_of``: active, valid that day,
    lowest type rank first (missing ranks last), then the highest id."""
    at = ts(as_of)
    valid = F.filter(
        addresses,
        lambda a: (a["status"] == "A")
        & a["valid_from"].isNotNull()
        & (a["valid_from"] <= at)
        & (a["valid_to"].isNull() | (a["valid_to"] >= at)),
    )
    best = F.array_min(
        F.transform(
            valid,
            lambda a: F.struct(
                a["type_rank"].isNull().alias("k1"),
                a["type_rank"].alias("k2"),
                a["address_id"].isNull().alias("k3"),
                (-a["address_id"]).alias("k4"),
                a.alias("addr"),
            ),
        )
    )
    return best["addr"]


def addresses_as_of(parties: DataFrame, as_of: datetime) -> DataFrame:
    """At most one address per party, as of a date."""
    return (
        parties.select("party_key", address_as_of(F.col("addresses"), as_of).alias("_addr"))
        .where(F.col("_addr").isNotNull())
        .select("party_key", *[F.col(f"_addr.{c}").alias(c) for c in ADDRESS_COLUMNS])
    )


def state_codes(code_values: DataFrame) -> DataFrame:
    return code_values.where(F.col("code_type") == "STAT").select(
        F.col("code").alias("_state_code"), F.col("description").alias("_state_name")
    )


def payment_terms_codes(code_values: DataFrame) -> DataFrame:
    return code_values.where(F.col("code_type") == "DISC").select(
        F.col("code").alias("_terms_code"), F.col("description").alias("_terms_desc")
    )


def vendor_profile_rows(parties: DataFrame, outer: bool) -> DataFrame:
    """One row per vendor profile of each party (``outer`` keeps parties with none)."""
    explode = F.explode_outer if outer else F.explode
    return parties.select(
        "party_key", "party_id", "short_name", "tax_id", explode("vendor_profiles").alias("profile")
    )


def vendor_phone_lines(parties: DataFrame) -> DataFrame:
    rows = vendor_profile_rows(parties, outer=False)
    p = F.col("profile")
    return rows.select(
        "party_key",
        p["phone_area"].alias("phone_area"),
        p["phone_number"].alias("phone_number"),
        p["phone_ext"].alias("phone_ext"),
        phone_line(p["phone_area"], p["phone_number"], p["phone_ext"]).alias("phone"),
    )


def _with_profile_codes(rows: DataFrame, code_values: DataFrame) -> DataFrame:
    """State code by exact state name and payment-terms text of the profile."""
    return rows.join(
        state_codes(code_values), F.col("profile.state_name") == F.col("_state_name"), "left"
    ).join(payment_terms_codes(code_values), F.col("profile.terms_code") == F.col("_terms_code"), "left")


def vendor_contact_sheet(parties: DataFrame, code_values: DataFrame) -> DataFrame:
    profiles = parties.select(
        "party_key",
        "short_name",
        preferred_email(F.col("emails"))["email"].alias("email"),
        F.explode("vendor_profiles").alias("profile"),
    )
    rows = _with_profile_codes(profiles, code_values)
    p = F.col("profile")
    return rows.select(
        "party_key",
        F.col("short_name").alias("merchant_name"),
        title_case(p["line1"]).alias("line1"),
        title_case(p["line2"]).alias("line2"),
        title_case(p["city"]).alias("city"),
        p["postal_code"].alias("postal_code"),
        F.col("_state_code").alias("state_code"),
        normalized_country(p["country"]).alias("country"),
        F.coalesce(F.col("_terms_desc"), F.lit(DEFAULT_PAYMENT_TERMS)).alias("payment_terms"),
        phone_line(p["phone_area"], p["phone_number"], p["phone_ext"]).alias("phone"),
        "email",
    )


def vendor_payment_methods(checks: DataFrame, payments: DataFrame) -> DataFrame:
    rows = live_checks(checks).select("check_num").join(payments.select("check_num", "party_key", "one_time_name"), "check_num")
    return rows.groupBy("party_key", "one_time_name").agg(
        distinct_joined(payment_method(F.col("check_num"))).alias("payment_type"),
        F.count(F.lit(1)).alias("payments"),
    )


VENDOR_SPEND_COLUMNS = (
    "vendor_id",
    "remi_id",
    "merchant_name",
    "address",
    "address_2nd",
    "city",
    "postal_code",
    "stvstastate_code",
    "country",
    "total_spend",
    "payment_currency",
    "payment_type",
    "total_currency",
    "number_of_checks",
    "payment_terms",
    "last_date_paid",
    "contact_name",
    "phone",
    "email_address",
    "tax_id",
    "buyer_entity_name",
    "vendor",
)

CHECK_COLUMNS = ("check_num", "bank_code", "check_date", "check_amt", "cancel_ind", "cancel_date")


def _paid_rows(checks: DataFrame, payments: DataFrame, d_from: datetime, d_to: datetime) -> DataFrame:
    """Live checks in the period joined to every payment row on check number."""
    return in_period(live_checks(checks), d_from, d_to).join(
        payments.select("check_num", "party_key", "one_time_name"), "check_num"
    )


def _payee_totals(rows: DataFrame) -> DataFrame:
    """Spend per payee before the party join: one row per (party_key,
    one_time_name) with its check sum, row count, methods and last date.

    All four re-aggregate exactly per profile group afterwards, and the
    busiest payee becomes a single row before it meets the party table.
    """
    return rows.groupBy("party_key", "one_time_name").agg(
        F.sum("check_amt").alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
        F.array_sort(F.collect_set(payment_method(F.col("check_num")))).alias("_methods"),
        F.max("check_date").alias("_last"),
    )


def _aggregate_spend(rows: DataFrame, keys: list[str], count_once: bool) -> DataFrame:
    """Spend, row count, methods and last date per profile group.

    ``rows`` are per-payee totals (see ``_payee_totals``) unless
    ``count_once``: then they are payment rows with their check columns,
    first reduced to distinct (group, check row) pairs so a check counts
    once per group however many of its payment rows reach it.
    """
    if count_once:
        rows = rows.select(*keys, *CHECK_COLUMNS).distinct()
        return rows.groupBy(*keys).agg(
            money_sum("check_amt").alias("_total"),
            F.count(F.lit(1)).alias("number_of_checks"),
            distinct_joined(payment_method(F.col("check_num"))).alias("payment_type"),
            F.max("check_date").alias("last_date_paid"),
        )
    return rows.groupBy(*keys).agg(
        money_sum("_total").alias("_total"),
        F.sum("_rows").cast("bigint").alias("number_of_checks"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_methods")))), "; ").alias("payment_type"),
        F.max("_last").alias("last_date_paid"),
    )


SPEND_KEYS = [
    "vendor_id",
    "merchant_name",
    "address",
    "address_2nd",
    "city",
    "postal_code",
    "stvstastate_code",
    "country",
    "payment_terms",
    "contact_name",
    "phone",
    "email_address",
    "tax_id",
]


def vendor_spend(
    checks: DataFrame,
    payments: DataFrame,
    parties: DataFrame,
    code_values: DataFrame,
    d_from: datetime,
    d_to: datetime,
    count_once: bool = False,
) -> DataFrame:
    """Spend per vendor profile in a period.

    Every payment row of a live check counts the whole check amount (so a
    check paying three invoices counts three times) unless ``count_once``.
    A vendor with two profiles gets a row per profile, each with the full
    spend; one-time payees group by their title-cased name.
    """
    rows = _paid_rows(checks, payments, d_from, d_to)
    # Both ways a busy payee shrinks before it meets its profile.
    rows = rows.distinct() if count_once else _payee_totals(rows)
    carried = [c for c in rows.columns if c not in ("party_key", "one_time_name")]
    vendor = parties.select(
        "party_key",
        "party_id",
        "short_name",
        "tax_id",
        "vendor_profiles",
        preferred_email(F.col("emails"))["email"].alias("_email"),
    )
    rows = rows.join(vendor, "party_key", "left").select(
        *rows.columns, "party_id", "short_name", "tax_id", "_email", F.explode_outer("vendor_profiles").alias("profile")
    )
    rows = _with_profile_codes(rows, code_values)
    p = F.col("profile")
    shaped = rows.select(
        *carried,
        F.col("party_id").alias("vendor_id"),
        F.coalesce(F.col("short_name"), title_case(F.col("one_time_name"))).alias("merchant_name"),
        title_case(p["line1"]).alias("address"),
        title_case(p["line2"]).alias("address_2nd"),
        title_case(p["city"]).alias("city"),
        p["postal_code"].alias("postal_code"),
        F.col("_state_code").alias("stvstastate_code"),
        normalized_country(p["country"]).alias("country"),
        F.coalesce(F.col("_terms_desc"), F.lit(DEFAULT_PAYMENT_TERMS)).alias("payment_terms"),
        p["contact"].alias("contact_name"),
        phone_line(p["phone_area"], p["phone_number"], p["phone_ext"]).alias("phone"),
        F.col("_email").alias("email_address"),
        "tax_id",
    )
    agg = _aggregate_spend(shaped, SPEND_KEYS, count_once)
    out = agg.select(
        "vendor_id",
        null_string().alias("remi_id"),
        "merchant_name",
        "address",
        "address_2nd",
        "city",
        "postal_code",
        "stvstastate_code",
        "country",
        money_mask(F.col("_total")).alias("total_spend"),
        F.lit("USD").alias("payment_currency"),
        "payment_type",
        money_mask(F.col("_total")).alias("total_currency"),
        "number_of_checks",
        "payment_terms",
        "last_date_paid",
        "contact_name",
        "phone",
        "email_address",
        "tax_id",
        null_string().alias("buyer_entity_name"),
        null_string().alias("vendor"),
    )
    # One-time payees share the null ID; the other columns spread them over the sort's tasks.
    return out.orderBy(F.col("vendor_id").desc_nulls_first(), *[c for c in out.columns if c != "vendor_id"])


LEGACY_KEYS = [k if k != "stvstastate_code" else "state_code" for k in SPEND_KEYS]


def vendor_spend_legacy(
    checks: DataFrame,
    payments: DataFrame,
    parties: DataFrame,
    d_from: datetime,
    d_to: datetime,
    as_of: datetime,
) -> DataFrame:
    """The older spend report: the payee's address as of a date (case kept,
    no US default for a missing country), 'Net ' plus the terms code, and
    numeric totals."""
    rows = _payee_totals(_paid_rows(checks, payments, d_from, d_to))
    addr = address_as_of(F.col("addresses"), as_of)
    vendor = parties.select(
        "party_key",
        "party_id",
        "short_name",
        "tax_id",
        "vendor_profiles",
        preferred_email(F.col("emails"))["email"].alias("_email"),
        *[addr[c].alias(f"_a_{c}") for c in ("line1", "line2", "city", "postal_code", "state_code", "country")],
    )
    rows = rows.join(vendor, "party_key", "left").select(
        *rows.columns,
        "party_id",
        "short_name",
        "tax_id",
        "_email",
        *[f"_a_{c}" for c in ("line1", "line2", "city", "postal_code", "state_code", "country")],
        F.explode_outer("vendor_profiles").alias("profile"),
    )
    p = F.col("profile")
    shaped = rows.select(
        "_total",
        "_rows",
        "_methods",
        "_last",
        F.col("party_id").alias("vendor_id"),
        F.coalesce(F.col("short_name"), title_case(F.col("one_time_name"))).alias("merchant_name"),
        F.col("_a_line1").alias("address"),
        F.col("_a_line2").alias("address_2nd"),
        F.col("_a_city").alias("city"),
        F.col("_a_postal_code").alias("postal_code"),
        F.col("_a_state_code").alias("state_code"),
        normalized_country(F.col("_a_country"), legacy=True).alias("country"),
        F.when(p["terms_code"].isNotNull(), F.concat(F.lit("Net "), p["terms_code"])).alias("payment_terms"),
        p["contact"].alias("contact_name"),
        phone_line(p["phone_area"], p["phone_number"], p["phone_ext"]).alias("phone"),
        F.col("_email").alias("email_address"),
        "tax_id",
    )
    agg = _aggregate_spend(shaped, LEGACY_KEYS, count_once=False)
    out = agg.select(
        "vendor_id",
        null_string().alias("remi_id"),
        "merchant_name",
        "address",
        "address_2nd",
        "city",
        "postal_code",
        "state_code",
        "country",
        F.col("_total").cast(MONEY_SUM).alias("total_spend"),
        F.lit("USD").alias("payment_currency"),
        "payment_type",
        F.col("_total").cast(MONEY_SUM).alias("total_currency"),
        "number_of_checks",
        "payment_terms",
        "last_date_paid",
        "contact_name",
        "phone",
        "email_address",
        "tax_id",
        null_string().alias("buyer_entity_name"),
        null_string().alias("vendor"),
    )
    # One-time payees share the null ID; the other columns spread them over the sort's tasks.
    return out.orderBy(F.col("vendor_id").desc_nulls_first(), *[c for c in out.columns if c != "vendor_id"])
