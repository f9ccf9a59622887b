"""Audits of payments: debts paid twice and yearly totals per taxpayer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.rules import STUDENT_REFUND_INVOICE_PREFIX
from campusflow.operators.common import money_sum, ts
from campusflow.operators.payables import live_checks

#: Equal amounts to one payee this close together are taken for one debt.
REPEAT_DAYS = 30


def _recurring(payments: DataFrame, key: str) -> DataFrame:
    """Payments whose amount comes under several check numbers for one value of ``key``."""
    same = Window.partitionBy(key, "net_amt")
    several = F.min("check_num").over(same) < F.max("check_num").over(same)
    return payments.where(F.col(key).isNotNull()).withColumn("_several", several).where("_several").drop("_several")


def duplicate_payments(payments: DataFrame, checks: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Pairs of live payments of one amount that share an invoice, or a payee within ``days``.

    Most amounts come once per invoice and once per payee, so payments that
    nothing can match are left out before dates are looked up and pairs made.
    Payments of one payee are only compared within stretches of ``days`` days
    and with the next stretch, so a payee with many equal payments never has
    all of them paired.
    """
    dates = live_checks(checks).groupBy("check_num").agg(F.min("check_date").alias("date"))
    paid = payments.where("net_amt > 0").select("invoice_code", "check_num", "party_key", "net_amt")

    def both_sides(key: str) -> tuple[DataFrame, DataFrame]:
        dated = _recurring(paid, key).join(dates, "check_num").distinct()
        dated = dated.withColumn("stretch", F.floor(F.datediff("date", F.lit("1970-01-01")) / days))
        first, second = ([F.col(c).alias(f"{side}_{c}") for c in dated.columns] for side in ("first", "second"))
        return dated.select(*first), dated.select(*second)

    same_amount = F.col("first_net_amt") == F.col("second_net_amt")
    in_order = F.struct("first_date", "first_check_num") < F.struct("second_date", "second_check_num")
    in_order &= F.col("first_check_num") != F.col("second_check_num")
    same_invoice = F.col("first_invoice_code") == F.col("second_invoice_code")

    first, second = both_sides("invoice_code")
    by_invoice = first.join(second, same_invoice & same_amount & in_order)
    first, second = both_sides("party_key")
    soon = first.withColumn("_met", F.explode(F.array(F.col("first_stretch"), F.col("first_stretch") + 1)))
    latest = F.col("first_date") + F.make_dt_interval(F.lit(days))
    by_payee = soon.join(
        second,
        (F.col("first_party_key") == F.col("second_party_key"))
        & same_amount
        & (F.col("_met") == F.col("second_stretch"))
        & in_order
        & (F.col("second_date") <= latest)
        & ~same_invoice,
    )

    def reported(pairs: DataFrame, same: bool) -> DataFrame:
        return pairs.select(
            F.col("first_party_key").alias("party_key"),
            F.col("first_net_amt").alias("net_amt"),
            F.col("first_invoice_code").alias("first_invoice"),
            F.col("first_check_num").alias("first_check"),
            "first_date",
            F.col("second_invoice_code").alias("second_invoice"),
            F.col("second_check_num").alias("second_check"),
            "second_date",
            F.lit(same).alias("same_invoice"),
        )

    # The same invoice can be paid under several payees, which the report doesn't tell apart.
    return reported(by_invoice, True).distinct().unionByName(reported(by_payee, False))


def taxpayer_totals(payments: DataFrame, checks: DataFrame, parties: DataFrame, year: int, threshold: float | str) -> DataFrame:
    """Taxpayers who were paid at least ``threshold`` in a calendar year.

    Parties that share a tax ID are one taxpayer; a party without one, and a
    one-time payee, stand for themselves.  Payments are summed per payee before
    they meet the parties.
    """
    start, end = ts(datetime(year, 1, 1)), ts(datetime(year + 1, 1, 1))
    in_year = live_checks(checks).where((F.col("check_date") >= start) & (F.col("check_date") < end)).select("check_num")
    counted = payments.where(~F.col("invoice_code").startswith(STUDENT_REFUND_INVOICE_PREFIX)).distinct()
    name = F.when(F.col("party_key").isNull(), F.nullif(F.upper(F.trim("one_time_name")), F.lit("")))
    payees = counted.join(in_year, "check_num", "left_semi").groupBy("party_key", name.alias("one_time_name")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("net_amt").alias("total")
    )
    payees = payees.where(F.col("party_key").isNotNull() | F.col("one_time_name").isNotNull())
    tax_ids = parties.select("party_key", F.when(F.trim("tax_id") != "", F.col("tax_id")).alias("tax_id"))
    payees = payees.join(tax_ids, "party_key", "left")
    # Payees without a tax ID are told apart by their own key.
    own = F.when(F.col("tax_id").isNull(), F.col("party_key"))
    totals = payees.groupBy("tax_id", own.alias("_own"), "one_time_name").agg(
        F.min("party_key").alias("party_key"),
        F.count("party_key").alias("parties"),
        F.sum("payments").alias("payments"),
        money_sum("total").alias("total"),
    )
    return totals.where(F.col("total") >= F.lit(str(threshold)).cast("decimal(27,2)")).select(
        "tax_id", "party_key", "one_time_name", "parties", "payments", "total"
    )
