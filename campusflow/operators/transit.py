"""Transit passes and student-account ledger analytics.

A student gets a transit pass when their transit-fee transactions in an
active pass term net to more than zero.  The fee sums are one partial
aggregation over the ledger (map-side combine absorbs the third-party
account that holds a large share of the rows); terms are a small, fixed
code table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.cards import (
    PASS_PREFIX,
    card_key_of_party,
    holder_id,
    legacy_pass_number,
    padded_card,
    pass_number,
)
from campusflow.operators.common import MONEY_SUM, hour_of, money_sum, ts

TRANSIT_FEE = "TBUS"
TRANSIT_ATTRIBUTE = "MTDB"
ALLOWLIST_CODE_TYPE = "MTDWL"
# Placeholder term codes that never count as a real term.
SENTINEL_TERMS: tuple[str, ...] = ("000000", "999999")


def active_pass_terms(terms: DataFrame, as_of: datetime) -> DataFrame:
    """Terms whose transit window contains ``as_of`` (both ends inclusive)."""
    at = ts(as_of)
    return terms.where((F.col("pass_start") <= at) & (F.col("pass_end") >= at)).select(
        "term_code", "pass_start", "pass_end"
    )


def active_terms_with_lead(
    terms: DataFrame, as_of: datetime, lead_days: int = 8, exclude: Sequence[str] = SENTINEL_TERMS
) -> DataFrame:
    """Terms in session on ``as_of`` or starting within ``lead_days``."""
    return terms.where(
        (F.col("start_date") <= ts(as_of + timedelta(days=lead_days)))
        & (F.col("end_date") >= ts(as_of))
        & ~F.col("term_code").isin(list(exclude))
    ).select("term_code", "start_date", "end_date")


def fee_rows(ledger: DataFrame, fee_code: str = TRANSIT_FEE) -> DataFrame:
    """Ledger rows of one detail code, matched exactly (no trimming or case folding)."""
    return ledger.where(F.col("detail_code") == fee_code)


def fee_nets(ledger: DataFrame, terms: DataFrame, fee_code: str = TRANSIT_FEE) -> DataFrame:
    """Net fee per (party_key, term_code) over the given terms."""
    return (
        fee_rows(ledger, fee_code)
        .join(terms.select("term_code"), "term_code", "left_semi")
        .groupBy("party_key", "term_code")
        .agg(money_sum("amount").alias("net_amount"))
    )


def net_fee_payers(ledger: DataFrame, active_terms: DataFrame, fee_code: str = TRANSIT_FEE) -> DataFrame:
    """(party_key, term_code) groups whose fee transactions net above zero."""
    return fee_nets(ledger, active_terms, fee_code).where(F.col("net_amount") > 0)


def ledger_by_active_term(ledger: DataFrame, active_terms: DataFrame, fee_code: str = TRANSIT_FEE) -> DataFrame:
    """Fee nets multiplied by the number of active terms.

    This is what a statement that pairs every transaction with every active
    term computes.  The pairing is not materialised: the term count is a
    scalar subquery and each group's sum is scaled by it, which keeps the
    sign (and so the pass decision) of the plain sum.
    """
    n_terms = active_terms.select(F.count(F.lit(1))).scalar()
    nets = fee_nets(ledger, active_terms, fee_code)
    total = (F.col("net_amount") * n_terms).cast(MONEY_SUM)
    return nets.select("party_key", "term_code", total.alias("repeated_total"), (total > 0).alias("positive"))


def payer_card_keys(payers: DataFrame, parties: DataFrame) -> DataFrame:
    """The card key (ID digits) of each paying party; payers with no party drop out."""
    return payers.select("party_key").join(
        parties.select("party_key", card_key_of_party(F.col("party_id")).alias("card_key")), "party_key"
    ).select("card_key")


def transit_passes(
    terms: DataFrame,
    ledger: DataFrame,
    parties: DataFrame,
    cards: DataFrame,
    as_of: datetime,
    fee_code: str = TRANSIT_FEE,
    prefix: str = PASS_PREFIX,
) -> DataFrame:
    """Pass numbers of every card issue whose holder paid the fee in an active term.

    Not de-duplicated: issues '00' and '01' of one card both export as '01'.
    """
    payers = net_fee_payers(ledger, active_pass_terms(terms, as_of), fee_code)
    keys = payer_card_keys(payers, parties)
    return cards.join(keys, padded_card(F.col("card_number")) == F.col("card_key"), "left_semi").select(
        pass_number(F.col("card_number"), F.col("issue_number"), prefix).alias("cardnumber")
    )


def passes_from_fee_nets(
    nets: DataFrame, parties: DataFrame, cards: DataFrame, prefix: str = PASS_PREFIX
) -> DataFrame:
    """Pass numbers from already-summed fee nets (used by the streaming export)."""
    keys = payer_card_keys(nets.where(F.col("net_amount") > 0), parties)
    return cards.join(keys, padded_card(F.col("card_number")) == F.col("card_key"), "left_semi").select(
        pass_number(F.col("card_number"), F.col("issue_number"), prefix).alias("cardnumber")
    )


def transit_passes_by_attribute(
    terms: DataFrame,
    learners: DataFrame,
    parties: DataFrame,
    cards: DataFrame,
    code_values: DataFrame,
    as_of: datetime,
    attribute: str = TRANSIT_ATTRIBUTE,
    prefix: str = PASS_PREFIX,
) -> DataFrame:
    """Distinct pass numbers of cards held by students carrying the transit
    attribute in an active term, or listed on the manual allowlist.

    Cards are matched through the ID rebuilt from the long card number.
    """
    active = active_pass_terms(terms, as_of)
    eligible = learners.where(F.array_contains(F.col("attributes"), attribute)).join(
        active.select("term_code"), "term_code", "left_semi"
    )
    by_attribute = parties.join(eligible.select("party_key"), "party_key", "left_semi").select(
        F.col("party_id").alias("holder")
    )
    by_list = code_values.where(F.col("code_type") == ALLOWLIST_CODE_TYPE).select(F.col("code").alias("holder"))
    holders = by_attribute.unionByName(by_list).distinct()
    return (
        cards.join(holders, holder_id(F.col("card_long")) == F.col("holder"), "left_semi")
        .select(legacy_pass_number(F.col("card_long"), F.col("issue_number"), prefix).alias("cardnumber"))
        .distinct()
    )


def pass_numbers(cards: DataFrame, prefix: str = PASS_PREFIX) -> DataFrame:
    return cards.select(
        "card_number",
        "card_long",
        "issue_number",
        pass_number(F.col("card_number"), F.col("issue_number"), prefix).alias("pass_number"),
        legacy_pass_number(F.col("card_long"), F.col("issue_number"), prefix).alias("legacy_pass_number"),
    )


def card_holder_ids(cards: DataFrame, parties: DataFrame) -> DataFrame:
    rows = cards.select("card_long", "issue_number", holder_id(F.col("card_long")).alias("holder_id"))
    return rows.join(
        parties.where(F.col("party_id").isNotNull()).select(F.col("party_id").alias("holder_id"), "party_key"),
        "holder_id",
        "left",
    ).select("card_long", "issue_number", "holder_id", "party_key")


def unmatched_cards(cards: DataFrame, parties: DataFrame) -> DataFrame:
    keys = parties.select(card_key_of_party(F.col("party_id")).alias("card_key")).where(F.col("card_key").isNotNull())
    return cards.join(keys, padded_card(F.col("card_number")) == F.col("card_key"), "left_anti").select(
        "card_number", "card_long", "issue_number", "issued_ts"
    )


def fee_payers_by_term(ledger: DataFrame, fee_code: str = TRANSIT_FEE) -> DataFrame:
    nets = fee_rows(ledger, fee_code).groupBy("party_key", "term_code").agg(F.sum("amount").alias("net"))
    return nets.groupBy("term_code").agg(
        F.count(F.when(F.col("net") > 0, 1)).alias("positive"),
        F.count(F.when(F.col("net") == 0, 1)).alias("zero"),
        F.count(F.when(F.col("net") < 0, 1)).alias("negative"),
        money_sum("net").alias("net_total"),
    )


def student_term_balances(ledger: DataFrame) -> DataFrame:
    amount = F.col("amount")
    return ledger.groupBy("party_key", "term_code").agg(
        money_sum(amount).alias("balance"),
        F.coalesce(money_sum(F.when(amount > 0, amount)), F.lit(0).cast(MONEY_SUM)).alias("charges"),
        F.coalesce(money_sum(F.when(amount < 0, amount)), F.lit(0).cast(MONEY_SUM)).alias("credits"),
        F.count(F.lit(1)).alias("rows"),
    )


def running_fee_balance(ledger: DataFrame, fee_code: str = TRANSIT_FEE) -> DataFrame:
    """Running fee balance per (party_key, term_code) after each transaction.

    Rows are ordered by (entry_ts, tran_number); rows tying on both share
    their running value.  To keep one busy account from landing in one
    task, the window is partitioned by (party, term, hour of entry): a
    small table of per-hour totals gives each hour's opening balance, and
    the running sum within the hour is added to it.  Ties share an
    entry_ts, so they always fall in the same hour.
    """
    rows = fee_rows(ledger, fee_code).select(
        "party_key", "term_code", "entry_ts", "tran_number", "amount", hour_of(F.col("entry_ts")).alias("_bucket")
    )
    bucket_totals = rows.groupBy("party_key", "term_code", "_bucket").agg(F.sum("amount").alias("_bucket_total"))
    opening = bucket_totals.select(
        "party_key",
        "term_code",
        "_bucket",
        F.coalesce(
            F.sum("_bucket_total").over(
                Window.partitionBy("party_key", "term_code")
                .orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_opening"),
    )
    in_bucket = Window.partitionBy("party_key", "term_code", "_bucket").orderBy("entry_ts", "tran_number")
    local = rows.withColumn("_local", F.sum("amount").over(in_bucket))
    return local.join(opening, ["party_key", "term_code", "_bucket"]).select(
        "party_key",
        "term_code",
        "entry_ts",
        "tran_number",
        "amount",
        (F.col("_opening") + F.col("_local")).cast(MONEY_SUM).alias("running"),
    )


LEDGER_COLUMNS = ("party_key", "tran_number", "term_code", "detail_code", "amount", "entry_ts", "description")


def ledger_duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows loaded more than once, with their number of copies.

    Row hashes are counted first; only rows whose hash repeats are then
    grouped on their full values, so the long descriptions of the other rows
    stay out of the grouping.
    """
    hashed = ledger.withColumn("_hash", F.xxhash64(*LEDGER_COLUMNS))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def approx_distinct_students_by_term(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    return ledger.groupBy("term_code").agg(
        F.approx_count_distinct("party_key", rsd).cast("double").alias("students"),
        F.count(F.lit(1)).alias("rows"),
    )


def ledger_late_posts(ledger: DataFrame, terms: DataFrame, grace_days: int = 0) -> DataFrame:
    """Ledger rows posted after their term ended (plus ``grace_days``), with
    the number of days late; rows of unknown terms are not reported."""
    ends = terms.select("term_code", "end_date")
    days_late = F.datediff(F.to_date("entry_ts"), F.to_date("end_date"))
    return (
        ledger.join(ends, "term_code")
        .where(days_late > grace_days)
        .select(
            "party_key", "tran_number", "term_code", "detail_code", "amount", "entry_ts", "end_date", days_late.alias("days_late")
        )
    )
