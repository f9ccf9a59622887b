"""Registered students without a transit fee, from two streams.

Registration events and ledger transactions arrive late and in any order, and
a fee can follow or be reversed long after the registration.  So neither
stream waits for the other: each keeps its own state (the last event of every
course, the fee sum of every student and term) in its own checkpoint, and the
current states are joined when the streams have been drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, LongType, StringType, StructField, StructType

from campusflow.operators.common import money_sum
from campusflow.operators.enrolment import last_event
from campusflow.operators.roster import KEY
from campusflow.operators.transit import TRANSIT_FEE, fee_rows
from campusflow.streaming.snapshots import changelog_writer, compact_changelog, latest_by_key, run_all_available

_KEY_FIELDS = [StructField("party_key", LongType()), StructField("term_code", StringType())]
COURSE_KEY = [*KEY, "crn"]
COURSES = StructType([*_KEY_FIELDS, StructField("crn", StringType()), StructField("registered", BooleanType())])
FEES = StructType([*_KEY_FIELDS, StructField("fee", DecimalType(27, 2))])


def course_states(events: DataFrame) -> DataFrame:
    """Whether each student is registered in each course by its last event."""
    known = events.where(F.col("party_key").isNotNull()).groupBy(*COURSE_KEY).agg(last_event().alias("last"))
    return known.select(*COURSE_KEY, F.col("last.registered").alias("registered"))


def fee_sums(ledger: DataFrame, fee_code: str = TRANSIT_FEE) -> DataFrame:
    return fee_rows(ledger, fee_code).groupBy(*KEY).agg(money_sum("amount").alias("fee"))


def unbilled(courses: DataFrame, fees: DataFrame) -> DataFrame:
    """Students registered in a term whose fees there sum to nothing or less."""
    registered = courses.where("registered").groupBy(*KEY).agg(F.count(F.lit(1)).alias("courses"))
    fee = F.coalesce("fee", F.lit(0)).cast("decimal(27,2)")
    return registered.join(fees, KEY, "left").select(*KEY, "courses", fee.alias("fee")).where(F.col("fee") <= 0)


def run_unbilled(spark: SparkSession, events: DataFrame, ledger: DataFrame, work: str, fee_code: str = TRANSIT_FEE) -> DataFrame:
    """Drain both streams and report; the same ``work`` folder resumes where the last run stopped."""
    run_all_available(
        [
            (course_states(events), f"{work}/checkpoint_courses", changelog_writer(f"{work}/courses"), "update"),
            (fee_sums(ledger, fee_code), f"{work}/checkpoint_fees", changelog_writer(f"{work}/fees"), "update"),
        ]
    )
    current = []
    for name, schema, keys in (("courses", COURSES, COURSE_KEY), ("fees", FEES, KEY)):
        compact_changelog(spark, f"{work}/{name}", schema, keys)
        current.append(latest_by_key(spark, f"{work}/{name}", schema, keys))
    return unbilled(*current)
