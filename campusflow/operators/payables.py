"""Accounts payable: checks, invoices, fund subtotals and the check register.

Joins go checks -> invoice payments (on check number) -> invoice lines (on
invoice code).  The fan-out of those joins is part of the reports' meaning:
an invoice's net amount is counted once per accounting line in the fund
subtotal and every repeated payment row repeats its lines.  The
``*_count_once`` variants count each invoice once per fund label.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.rules import (
    NAME_NOT_FOUND,
    PARENT_PLUS_REFUND,
    REFUND_PAYEE,
    REFUND_PREFIX,
    STUDENT_REFUND_INVOICE_PREFIX,
    commodity_amount,
    excluded_fund,
    fund_label,
    fund_prefix,
    line_amount,
    payment_method,
    signed_amount,
    split_amount,
)
from campusflow.functions.text import money_mask, title_case
from campusflow.operators.common import MONEY_SUM, money_sum, ts


# ---------------------------------------------------------------- predicates


def in_period(df: DataFrame, d_from: datetime, d_to: datetime, column: str = "check_date") -> DataFrame:
    """Rows whose ``column`` lies in ``[d_from, d_to]``; a time after midnight
    on the last day is outside when ``d_to`` is midnight."""
    return df.where(F.col(column).between(ts(d_from), ts(d_to)))


def live_checks(checks: DataFrame) -> DataFrame:
    """Checks not voided: only a NULL cancel flag is live ('N' is void too)."""
    return checks.where(F.col("cancel_ind").isNull())


def void_check_rows(checks: DataFrame) -> DataFrame:
    return checks.where(F.col("cancel_ind").isNotNull())


def bank_codes(code_values: DataFrame) -> DataFrame:
    """Bank accounts: ``bank_code`` and ``bank_name``."""
    return code_values.where(F.col("code_type") == "BANK").select(
        F.col("code").alias("bank_code"), F.col("description").alias("bank_name")
    )


def fund_labels(lines: DataFrame) -> DataFrame:
    return lines.select(
        "invoice_code", "seq_num", "fund_code", fund_label(F.col("fund_code")).alias("fund_label")
    )


def titled_descriptions(lines: DataFrame) -> DataFrame:
    return lines.select("invoice_code", "seq_num", "description", title_case(F.col("description")).alias("titled"))


def is_refund_description(description: Column) -> Column:
    """True when the title-cased description starts with the financial-aid
    refund phrase.

    Title-casing is the costly part, so it is guarded by a cheap exact
    pre-test: a title-cased text can only start with the phrase if its
    lower-cased text starts with the lower-cased phrase (the phrase is
    ASCII, and only 'r', 'a', 'o', 'f', ... themselves case-map onto its
    letters).  ``And`` short-circuits, so only candidate refund lines are
    title-cased.
    """
    return description.isNotNull() & (
        F.lower(description).startswith(REFUND_PREFIX.lower())
        & title_case(description).startswith(REFUND_PREFIX)
    )


def register_line_filter(fund_code: Column, invoice_code: Column, description: Column) -> Column:
    """Lines the register shows: a fund outside the excluded prefixes, a
    non-student-refund invoice code and a description that is present and
    not a financial-aid refund.  NULL fund codes and descriptions drop out."""
    return (
        fund_code.isNotNull()
        & ~excluded_fund(fund_code)
        & ~invoice_code.startswith(STUDENT_REFUND_INVOICE_PREFIX)
        & description.isNotNull()
        & ~is_refund_description(description)
    )


# -------------------------------------------------------------- expressions


def amount_of_line() -> Column:
    """Signed line amount over a joined payment/line row."""
    return line_amount(
        F.col("single_acctg_ind"),
        F.col("credit_memo_ind"),
        F.col("approved_amt"),
        F.col("approved_pct"),
        F.col("quantity"),
        F.col("unit_price"),
        F.col("tax_amt"),
        F.col("extra_amt"),
        F.col("discount_amt"),
    )


def is_student_refund(titled: Column) -> Column:
    """True when a title-cased description is that of a student refund, whose payee is masked."""
    return titled.startswith(REFUND_PREFIX) | (titled == PARENT_PLUS_REFUND)


def payee_display_name(student_refund: Column, party_found: Column, full_name: Column, one_time_name: Column) -> Column:
    """Name shown for the payee of a line.

    Student refunds are masked whatever the payee; otherwise the party's
    full name, or the invoice's one-time name when there is no party or the
    name lookup reports a miss.
    """
    return (
        F.when(student_refund, F.lit(REFUND_PAYEE))
        .when(~party_found | full_name.startswith(NAME_NOT_FOUND), one_time_name)
        .otherwise(full_name)
    )


# ------------------------------------------------------------------- joins


def paid_lines(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Every payment row joined to every line of its invoice."""
    return payments.join(lines, "invoice_code")


def invoice_line_amounts(payments: DataFrame, lines: DataFrame) -> DataFrame:
    return paid_lines(payments, lines).select(
        "invoice_code", "check_num", "seq_num", amount_of_line().alias("line_amt")
    )


def payee_display_names(payments: DataFrame, lines: DataFrame, parties: DataFrame) -> DataFrame:
    """Display name per distinct (invoice_code, seq_num, party_key, one_time_name).

    Payees and lines are de-duplicated separately before they meet, so
    repeated payment rows of a busy payee never fan out.  Of a line's
    description only whether it is a student refund is kept (rows sharing a
    line key are copies), and payees get their names before the many lines
    are joined.
    """
    people = parties.select("party_key", "full_name", F.lit(True).alias("_found"))
    payees = payments.select("invoice_code", "party_key", "one_time_name").distinct().join(people, "party_key", "left")
    titled = lines.select("invoice_code", "seq_num", title_case(F.col("description")).alias("_titled"))
    refunds = titled.select("invoice_code", "seq_num", is_student_refund(F.col("_titled")).alias("_refund"))
    return payees.join(refunds.dropDuplicates(["invoice_code", "seq_num"]), "invoice_code").select(
        "invoice_code",
        "seq_num",
        "party_key",
        "one_time_name",
        payee_display_name(
            F.col("_refund"),
            F.coalesce(F.col("_found"), F.lit(False)),
            F.col("full_name"),
            F.col("one_time_name"),
        ).alias("vendor_name"),
    )


# ------------------------------------------------------------- aggregations


def fund_check_totals(payments: DataFrame, lines: DataFrame, count_once: bool = False) -> DataFrame:
    """Net amount per (fund label, check number).

    By default an invoice's net amount is added once per line of the label
    (and once more per repeated payment row).  With ``count_once`` each
    distinct payment row counts once per label among its invoice's lines.
    No date, fund or refund filter applies.

    Both sides are reduced before the join: lines to a count per (invoice,
    label), payments to a net per (invoice, check).  The sum over joined
    (payment, line) pairs is then the sum of net x line count, so the join
    never materialises the pairs.
    """
    labelled = lines.where(F.col("fund_code").isNotNull()).select(
        "invoice_code", fund_label(F.col("fund_code")).alias("fund")
    )
    if count_once:
        per_label = labelled.distinct().withColumn("_lines", F.lit(1))
        pay = payments.distinct()
    else:
        per_label = labelled.groupBy("invoice_code", "fund").agg(F.count(F.lit(1)).cast("int").alias("_lines"))
        pay = payments
    per_check = pay.groupBy("invoice_code", "check_num").agg(F.sum("net_amt").alias("_net"))
    return (
        per_check.join(per_label, "invoice_code")
        .groupBy("fund", "check_num")
        .agg(money_sum(F.col("_net") * F.col("_lines")).alias("amount"))
    )


def bank_totals(checks: DataFrame, code_values: DataFrame, d_from: datetime, d_to: datetime) -> DataFrame:
    """Sum and count of live checks in the period per known bank account."""
    live = in_period(live_checks(checks), d_from, d_to).groupBy("bank_code").agg(
        money_sum("check_amt").alias("bank_sum"), F.count(F.lit(1)).alias("check_count")
    )
    return live.join(bank_codes(code_values), "bank_code").select("bank_code", "bank_name", "bank_sum", "check_count")


def void_checks(checks: DataFrame, payments: DataFrame) -> DataFrame:
    """Voided checks with their number of payment rows and days to void.

    Payment rows are counted per check number before the join, so a check
    with many invoices never fans out.
    """
    counts = payments.groupBy("check_num").agg(F.count(F.lit(1)).alias("invoices"))
    return (
        void_check_rows(checks)
        .join(counts, "check_num", "left")
        .select(
            "check_num",
            "bank_code",
            "check_date",
            "cancel_ind",
            "cancel_date",
            "check_amt",
            F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
            F.datediff(F.to_date("cancel_date"), F.to_date("check_date")).alias("days_to_void"),
        )
    )


def line_sums(lines: DataFrame, *keys: Column) -> DataFrame:
    """Per invoice and ``keys``: the summed line amounts under each
    accounting mode, and the number of lines.

    A line's amount depends on its payment only through the invoice's mode
    flag and credit-memo sign, so lines can be summed per invoice before
    they meet the payments; the spend reports then join one row per
    (invoice, key) instead of every line.
    """
    split = split_amount(F.col("approved_amt"), F.col("approved_pct"))
    commodity = commodity_amount(*map(F.col, ("quantity", "unit_price", "tax_amt", "extra_amt", "discount_amt")))
    return lines.groupBy("invoice_code", *keys).agg(
        F.sum(split).alias("_split"), F.sum(commodity).alias("_commodity"), F.count(F.lit(1)).alias("_lines")
    )


def _paid_amount() -> Column:
    """Signed amount of a payment row joined to its invoice's line sums."""
    return signed_amount(*map(F.col, ("single_acctg_ind", "credit_memo_ind", "_split", "_commodity")))


def _live_payments(checks: DataFrame, payments: DataFrame, *period: Column) -> DataFrame:
    """Payments of live checks, with only the ``period`` of the check's date."""
    return (
        live_checks(checks)
        .select("check_num", *period)
        .join(payments.select("check_num", "invoice_code", "party_key", "one_time_name", "single_acctg_ind", "credit_memo_ind"), "check_num")
    )


def monthly_fund_spend(checks: DataFrame, payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Paid line amounts and line counts per month of the live check and fund label."""
    sums = line_sums(lines, fund_label(F.col("fund_code")).alias("fund"))
    rows = _live_payments(checks, payments, F.col("check_date")).join(sums, "invoice_code")
    month = F.format_string("%04d-%02d", F.year("check_date"), F.month("check_date"))
    return rows.groupBy(month.alias("month"), "fund").agg(
        money_sum(_paid_amount()).alias("amount"), F.sum("_lines").cast("bigint").alias("lines")
    )


def payee_fund_spend(checks: DataFrame, payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Paid line amounts per year, fund label and payee (party, or folded one-time name)."""
    sums = line_sums(lines, fund_prefix(F.col("fund_code")).alias("fund_code"))
    rows = _live_payments(checks, payments, F.year("check_date").alias("year")).join(sums, "invoice_code")
    return rows.groupBy(
        "year",
        fund_label(F.col("fund_code")).alias("fund"),
        F.col("party_key").alias("payee_key"),
        F.when(F.col("party_key").isNull(), F.upper(F.trim(F.col("one_time_name")))).alias("payee_name"),
    ).agg(money_sum(_paid_amount()).alias("amount"))


def approx_distinct_payees_by_fund(payments: DataFrame, lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct payees per fund label.

    Only which payees and which labels an invoice has matters, so both
    sides are reduced to distinct (invoice, payee) and (invoice, label)
    before the join; the sketch then merges partially per label.
    """
    payees = payments.select("invoice_code", "party_key").distinct()
    labels = (
        lines.where(F.col("fund_code").isNotNull())
        .select("invoice_code", fund_label(F.col("fund_code")).alias("fund"))
        .distinct()
    )
    return payees.join(labels, "invoice_code").groupBy("fund").agg(
        F.approx_count_distinct("party_key", rsd).cast("double").alias("payees")
    )


def check_amount_quantiles(checks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of check amounts per bank.

    ``percentile_approx`` keeps a mergeable quantile summary per bank, so
    it aggregates partially on every executor before the shuffle; the rank
    error is at most ``rows / accuracy``.
    """
    q = F.percentile_approx(F.col("check_amt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        checks.groupBy("bank_code")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("bank_code", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def reused_check_numbers(checks: DataFrame) -> DataFrame:
    return (
        checks.groupBy("check_num")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("bank_code").alias("banks"),
            F.array_sort(F.collect_set("bank_code")).alias("bank_codes"),
            money_sum("check_amt").alias("total_amt"),
        )
        .where(F.col("rows") >= 2)
    )


def unmatched_invoice_payments(payments: DataFrame, checks: DataFrame, lines: DataFrame) -> DataFrame:
    """Payment rows whose check number or invoice code matches nothing."""
    check_keys = checks.select("check_num").distinct().withColumn("_has_check", F.lit(True))
    line_keys = lines.select("invoice_code").distinct().withColumn("_has_lines", F.lit(True))
    flagged = payments.join(check_keys, "check_num", "left").join(line_keys, "invoice_code", "left")
    no_check = F.col("_has_check").isNull()
    no_lines = F.col("_has_lines").isNull()
    return flagged.where(no_check | no_lines).select(
        "invoice_code",
        "check_num",
        "net_amt",
        F.when(no_check & no_lines, F.lit("neither")).when(no_check, F.lit("no check")).otherwise(F.lit("no lines")).alias("problem"),
    )


def payment_method_totals(checks: DataFrame) -> DataFrame:
    return (
        live_checks(checks)
        .groupBy(F.year("check_date").alias("year"), payment_method(F.col("check_num")).alias("method"), "bank_code")
        .agg(F.count(F.lit(1)).alias("checks"), money_sum("check_amt").alias("amount"))
    )


def top_payees_by_year(checks: DataFrame, payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` payees paid most per year (ties to the smaller party key).

    Amounts are aggregated per (year, payee) first; ``row_number() <= k`` is
    then planned with a partial group limit before the shuffle, so each
    task sends at most ``k`` rows per year however many payees there are.
    """
    from pyspark.sql import Window

    paid = (
        live_checks(checks)
        .select("check_num", "check_date")
        .join(payments.where(F.col("party_key").isNotNull()).select("check_num", "party_key", "net_amt"), "check_num")
        .groupBy(F.year("check_date").alias("year"), "party_key")
        .agg(money_sum("net_amt").alias("paid"))
    )
    w = Window.partitionBy("year").orderBy(F.col("paid").desc(), F.col("party_key").asc())
    return paid.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "year", "rank", "party_key", "paid"
    )


def money_mask_text(checks: DataFrame) -> DataFrame:
    return checks.select("check_num", "check_amt", money_mask(F.col("check_amt")).alias("amount_text"))


# ---------------------------------------------------------------- register

REGISTER_COLUMNS = (
    "Fund",
    "farinva_seq_num",
    "fabinvh_code",
    "chk_number",
    "check_date",
    "check_status",
    "void_date",
    "chk_check_amount",
    "bank_totals",
    "bank_account_name",
    "checkrun_run",
    "vendor_number",
    "vendor_name",
    "address",
    "creation_date",
    "inv_chk_number",
    "inv_amt",
    "inv_description",
)


def register_rows(
    checks: DataFrame,
    payments: DataFrame,
    lines: DataFrame,
    code_values: DataFrame,
    parties: DataFrame,
    d_from: datetime,
    d_to: datetime,
    count_once: bool = False,
) -> DataFrame:
    """Paid invoice lines of checks dated in the period, in no order.

    Each row carries its fund label, the check's subtotal for that label,
    the bank's live-check total for the period and a masked payee name.
    Voided checks are listed, but their bank must have a live total.

    Plan shape: checks are filtered on date at the scan, payment rows are
    semi-joined to those check numbers and lines to those payments' invoices,
    so neither the subtotal nor the detail works on the whole history.
    """
    period_checks = in_period(checks, d_from, d_to)
    period_payments = payments.join(period_checks.select("check_num"), "check_num", "left_semi")
    lines = lines.join(period_payments.select("invoice_code"), "invoice_code", "left_semi")

    subtotals = fund_check_totals(period_payments, lines, count_once=count_once).select(
        F.col("fund").alias("Fund"), "check_num", F.col("amount").alias("chk_check_amount")
    )
    banks = bank_totals(checks, code_values, d_from, d_to).select(
        "bank_code", F.col("bank_sum").alias("bank_totals"), F.col("bank_name").alias("bank_account_name")
    )

    shown_lines = lines.where(
        register_line_filter(F.col("fund_code"), F.col("invoice_code"), F.col("description"))
    ).withColumn("Fund", fund_label(F.col("fund_code")))
    people = parties.select("party_key", "party_id", "full_name", F.lit(True).alias("_found"))

    detail = (
        period_checks.join(period_payments, "check_num")
        .join(shown_lines, "invoice_code")
        .join(subtotals, ["Fund", "check_num"])
        .join(banks, "bank_code")
        .join(people, "party_key", "left")
    )
    # Title case is computed after the joins, on register rows only.
    detail = detail.withColumn("_titled", title_case(F.col("description")))
    inv_amt = amount_of_line()
    return detail.select(
        F.col("Fund"),
        F.col("seq_num").alias("farinva_seq_num"),
        F.col("invoice_code").alias("fabinvh_code"),
        F.col("check_num").alias("chk_number"),
        F.col("check_date"),
        F.col("cancel_ind").alias("check_status"),
        F.col("cancel_date").alias("void_date"),
        F.col("chk_check_amount").cast(MONEY_SUM),
        F.col("bank_totals").cast(MONEY_SUM),
        F.col("bank_account_name"),
        F.lit("na").alias("checkrun_run"),
        F.col("party_id").alias("vendor_number"),
        payee_display_name(
            is_student_refund(F.col("_titled")),
            F.coalesce(F.col("_found"), F.lit(False)),
            F.col("full_name"),
            F.col("one_time_name"),
        ).alias("vendor_name"),
        F.lit(" ").alias("address"),
        F.col("check_date").alias("creation_date"),
        F.col("invoice_code").alias("inv_chk_number"),
        inv_amt.alias("inv_amt"),
        F.col("_titled").alias("inv_description"),
        F.col("fund_code").alias("_fund_code"),
    )


def check_register(
    checks: DataFrame,
    payments: DataFrame,
    lines: DataFrame,
    code_values: DataFrame,
    parties: DataFrame,
    d_from: datetime,
    d_to: datetime,
    count_once: bool = False,
) -> DataFrame:
    """The register's rows (see ``register_rows``), sorted for print."""
    rows = register_rows(checks, payments, lines, code_values, parties, d_from, d_to, count_once)
    return rows.orderBy(
        F.col("_fund_code").asc_nulls_last(),
        F.col("bank_account_name").asc_nulls_last(),
        F.col("chk_number").asc_nulls_last(),
        F.col("inv_amt").asc_nulls_last(),
    ).select(*REGISTER_COLUMNS)


def register_bank_gap(register: DataFrame) -> DataFrame:
    """Register line totals per bank next to the bank's live-check total."""
    agg = register.groupBy("bank_account_name").agg(
        F.max("bank_totals").alias("bank_totals"),
        money_sum("inv_amt").alias("register_amt"),
        money_sum(F.when(F.col("check_status").isNotNull(), F.col("inv_amt")).otherwise(F.lit(0))).alias("void_amt"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return agg.select(
        "bank_account_name",
        F.col("bank_totals").cast(MONEY_SUM),
        "register_amt",
        "void_amt",
        "line_count",
        (F.col("bank_totals") - F.col("register_amt")).cast(MONEY_SUM).alias("gap"),
    )


def check_invoice_mismatch(checks: DataFrame, payments: DataFrame) -> DataFrame:
    """Checks whose amount differs from the net total of the invoice payment
    rows on their check number (no rows counts as a total of zero).

    Payments are summed per check number before the join, so a check with
    many invoices is one row on the payment side.
    """
    per_check = payments.groupBy("check_num").agg(
        F.count(F.lit(1)).alias("invoices"), money_sum("net_amt").alias("invoice_total")
    )
    joined = checks.join(per_check, "check_num", "left").select(
        "check_num",
        "bank_code",
        "check_date",
        "cancel_ind",
        "check_amt",
        F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce(F.col("invoice_total"), F.lit(0).cast(MONEY_SUM)).alias("invoice_total"),
    )
    return joined.withColumn("gap", (F.col("check_amt") - F.col("invoice_total")).cast(MONEY_SUM)).where(F.col("gap") != 0)


def one_time_payee_variants(payments: DataFrame) -> DataFrame:
    """One-time payee names that differ only by case, spacing or punctuation.

    The name key keeps letters and digits, upper-cased.  One row per
    spelling of a key that has two or more spellings, with that spelling's
    payment count and net total and the key's number of spellings.
    """
    named = payments.where(F.col("party_key").isNull() & F.col("one_time_name").isNotNull()).withColumn(
        "name_key", F.upper(F.regexp_replace(F.col("one_time_name"), r"[^\p{L}\p{N}]", ""))
    )
    spellings = named.groupBy("name_key", "one_time_name").agg(
        F.count(F.lit(1)).alias("payments"), money_sum("net_amt").alias("net_total")
    )
    per_key = spellings.groupBy("name_key").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") >= 2)
    return spellings.join(per_key, "name_key").select("name_key", "one_time_name", "payments", "net_total", "spellings")
