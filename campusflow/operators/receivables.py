"""Student receivables: what students owe, how old it is and which sponsor pays it.

Every report first sums the ledger per student, map-side, so the third-party
account that holds a large share of the rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.operators.common import MONEY_SUM, money_sum, ts
from campusflow.operators.roster import KEY, is_live

#: Upper age in days of each class but the last, newest first.
AGE_LIMITS = {"due_30": 30, "due_60": 60, "due_90": 90}
OLDEST = "due_older"
#: Detail codes of payments and refunds; every other code is a charge.
PAYMENT_CODES = ("PAYC", "PAYW", "REFN")


def receivables_aging(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Unpaid charges per student and age, after credits paid the oldest charges first.

    The age classes follow each other in time, so paying oldest first takes
    only sums: of all charges up to the end of a class, the credits leave
    ``max(0, charges - credits)`` unpaid, and what an older class leaves is
    not this one's.  Charges never have to be put in order one by one.
    """
    amount, entered = F.col("amount"), F.col("entry_ts")
    ends = {name: as_of - timedelta(days=days) for name, days in AGE_LIMITS.items()}
    # Charges that are at least as old as each class's newest ones.
    older_than = {OLDEST: entered < ts(ends["due_90"]), "due_90": entered < ts(ends["due_60"])}
    older_than |= {"due_60": entered < ts(ends["due_30"]), "due_30": F.lit(True)}
    zero = F.lit(0).cast(MONEY_SUM)

    def total(condition: Column) -> Column:
        return F.coalesce(money_sum(F.when(condition, amount)), zero)

    sums = ledger.where(entered <= ts(as_of)).groupBy("party_key").agg(
        total(amount < 0).alias("_credits"), *[total((amount > 0) & old).alias(name) for name, old in older_than.items()]
    )
    unpaid = {name: F.greatest(F.col(name) + F.col("_credits"), zero) for name in older_than}
    classes, before = {}, zero
    for name, left in unpaid.items():
        classes[name] = (left - before).cast(MONEY_SUM)
        before = left
    due = sums.select("party_key", *[classes[name].alias(name) for name in (*AGE_LIMITS, OLDEST)])
    everything = reduce(Column.__add__, [F.col(name) for name in classes]).cast(MONEY_SUM)
    return due.withColumn("total_due", everything).where(F.col("total_due") > 0)


def paying_contracts(assignments: DataFrame) -> DataFrame:
    """The one contract that pays for each student and term.

    Of the authorised, live assignments that with the lowest priority number
    pays; ties go to the smallest sponsor, then the smallest contract.
    """
    counting = assignments.where((F.col("auth_ind") == "Y") & is_live(F.col("del_ind")))
    first = F.min(F.struct("priority", "sponsor_key", "contract_num")).alias("_first")
    return counting.groupBy(*KEY).agg(first).select(*KEY, "_first.sponsor_key", "_first.contract_num")


def sponsor_bill_lines(assignments: DataFrame, ledger: DataFrame, payment_codes: Sequence[str] = PAYMENT_CODES) -> DataFrame:
    """Charges of each student and term with the contract they are billed to."""
    charges = ledger.where(~F.col("detail_code").isin(list(payment_codes))).groupBy(*KEY)
    charges = charges.agg(money_sum("amount").alias("charges")).where(F.col("charges") > 0)
    return paying_contracts(assignments).join(charges, KEY).select(
        "sponsor_key", "contract_num", "term_code", "party_key", "charges"
    )


def sponsor_bill_totals(lines: DataFrame) -> DataFrame:
    """Each contract's bill per term: number of students and total charges."""
    return lines.groupBy("sponsor_key", "contract_num", "term_code").agg(
        F.count(F.lit(1)).alias("students"), money_sum("charges").alias("charges")
    )
