"""Enrolment over time: roster history, course registrations and what became of students."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.operators.roster import (
    CONTRACT_NUM,
    DUAL_ENROLMENT,
    KEY,
    SPONSOR_KEY,
    is_live,
    of_contract,
    open_contract_terms,
)

CONTRACT_KEY = ["party_key", "term_code", "sponsor_key", "contract_num"]
LIVE, DELETED, ABSENT = "live", "deleted", "absent"


def assignment_history(snapshots: DataFrame) -> DataFrame:
    """Every change of a student's contract between successive snapshots.

    A contract is live, deleted or, where a snapshot has no row of it, absent.
    Rows only show the first two.  So each row is compared with the contract's
    row before it, and also gives a change to absent if the next snapshot lacks
    the contract.
    """
    taken = snapshots.select("snapshot_ts").distinct()  # a row per snapshot
    in_order = Window.orderBy("snapshot_ts")
    taken = taken.select("snapshot_ts", F.row_number().over(in_order).alias("n"), F.lead("snapshot_ts").over(in_order).alias("following"))
    live = F.max(is_live(F.col("del_ind")))
    states = snapshots.groupBy(*CONTRACT_KEY, "snapshot_ts").agg(F.when(live, LIVE).otherwise(DELETED).alias("state"))
    by_contract = Window.partitionBy(*CONTRACT_KEY).orderBy("n")
    states = states.join(taken, "snapshot_ts").select(
        "*", F.lag(F.struct("n", "state")).over(by_contract).alias("before"), F.lead("n").over(by_contract).alias("next")
    )
    old = F.when(F.col("before.n") == F.col("n") - 1, F.col("before.state")).otherwise(ABSENT)
    seen = F.struct(F.col("snapshot_ts"), old.alias("old_state"), F.col("state").alias("new_state"))
    gone = F.struct(F.col("following").alias("snapshot_ts"), F.col("state").alias("old_state"), F.lit(ABSENT).alias("new_state"))
    vanishes = F.col("following").isNotNull() & ~F.col("next").eqNullSafe(F.col("n") + 1)
    changes = F.array_compact(F.array(F.when(old != F.col("state"), seen), F.when(vanishes, gone)))
    rows = states.select(*CONTRACT_KEY, F.explode(changes).alias("change")).select(*CONTRACT_KEY, "change.*")
    step = F.row_number().over(Window.partitionBy(*CONTRACT_KEY).orderBy("snapshot_ts"))
    return rows.select(*CONTRACT_KEY, step.alias("step"), "snapshot_ts", "old_state", "new_state")


def is_register(kind: Column) -> Column:
    return F.lower(kind) == "register"


def last_event() -> Column:
    """The event that decides whether a course is registered.

    It is the latest by event time, then the larger event ID; of rows that tie
    on both, one that registers wins.
    """
    return F.max(F.struct("event_ts", "event_id", is_register(F.col("kind")).alias("registered")))


def without_registration(
    terms: DataFrame,
    assignments: DataFrame,
    events: DataFrame,
    sponsor_key: int = SPONSOR_KEY,
    contract_num: int = CONTRACT_NUM,
) -> DataFrame:
    """Covered students of open contract terms who are registered in no course.

    Only the covered students' events are grouped by course.
    """
    live = assignments.where(of_contract(sponsor_key, contract_num) & is_live(F.col("del_ind"))).select(*KEY).distinct()
    covered = live.join(open_contract_terms(terms, sponsor_key, contract_num), "term_code", "left_semi")
    courses = events.join(covered, KEY, "left_semi").groupBy(*KEY, "crn").agg(last_event().alias("last"))
    students = courses.groupBy(*KEY).agg(
        F.max("last.registered").alias("registered"),
        F.count(F.lit(1)).alias("dropped_courses"),
        F.max("last.event_ts").alias("last_event_ts"),
    )
    idle = covered.join(students, KEY, "left").where(~F.coalesce("registered", F.lit(False)))
    return idle.select(*KEY, F.coalesce("dropped_courses", F.lit(0)).cast("bigint").alias("dropped_courses"), "last_event_ts")


def dual_enrolment_outcomes(
    learners: DataFrame,
    parties: DataFrame,
    assignments: DataFrame,
    sponsor_key: int = SPONSOR_KEY,
    contract_num: int = CONTRACT_NUM,
) -> DataFrame:
    """Dual-enrolment students who later enrol as regular students, per first
    term, high school and whether the contract ever covered them."""
    kind, term = F.col("student_type"), F.col("term_code")
    students = learners.groupBy("party_key").agg(
        F.min(F.when(kind == DUAL_ENROLMENT, term)).alias("cohort"), F.max(F.when(kind != DUAL_ENROLMENT, term)).alias("_regular")
    )
    students = students.where(F.col("cohort").isNotNull())
    covered = assignments.where(of_contract(sponsor_key, contract_num) & is_live(F.col("del_ind")))
    covered = covered.select("party_key", F.lit(True).alias("_covered")).distinct()
    rows = students.join(parties.select("party_key", "school_code"), "party_key", "left").join(covered, "party_key", "left")
    return rows.groupBy("cohort", "school_code", F.coalesce("_covered", F.lit(False)).alias("covered")).agg(
        F.count(F.lit(1)).alias("students"), F.count_if(F.col("_regular") > F.col("cohort")).alias("continued")
    )


def enrolment_pace(events: DataFrame, terms: DataFrame) -> DataFrame:
    """Seats taken, and students who hold one, at the end of each day of a term's registration.

    A day's events leave a seat taken or free, so only the change to the day
    before counts.  Changes are summed per day before they are added up, which
    leaves a row per term and day for that last step.
    """
    starts = terms.select("term_code", F.to_date("start_date").alias("_start"))
    known = events.where(F.col("party_key").isNotNull()).join(starts, "term_code")
    known = known.withColumn("day", F.datediff(F.to_date("event_ts"), "_start"))
    ends = known.groupBy(*KEY, "crn", "day").agg(last_event().alias("last"))
    taken = F.col("last.registered").cast("int")
    by_seat = Window.partitionBy(*KEY, "crn").orderBy("day")
    seats = ends.select(*KEY, "day", (taken - F.coalesce(F.lag(taken).over(by_seat), F.lit(0))).alias("change"))
    held = seats.groupBy(*KEY, "day").agg(F.sum("change").alias("change"))
    by_student = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    held = held.withColumn("_held", F.sum("change").over(by_student))
    now, before = F.col("_held") > 0, F.col("_held") - F.col("change") > 0
    days = held.withColumn("_student", now.cast("int") - before.cast("int")).groupBy("term_code", "day").agg(
        F.sum("change").alias("seats"), F.sum("_student").alias("students")
    )
    calendar = days.groupBy("term_code").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = calendar.select("term_code", F.explode("days").alias("day"))
    so_far = Window.partitionBy("term_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(days, ["term_code", "day"], "left").select(
        "term_code",
        "day",
        F.coalesce(F.sum("seats").over(so_far), F.lit(0)).cast("bigint").alias("seats"),
        F.coalesce(F.sum("students").over(so_far), F.lit(0)).cast("bigint").alias("students"),
    )
