"""Registration events as a stream: dedup, current state, counts, roster.

Events arrive late, out of order and replayed.  Every result here is
defined so that arrival order cannot change it: state is keyed by event id
or by (student, term, section) and reduced with order-free aggregates
(min/max over structs), whose state Spark keeps in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from campusflow.operators import roster as rs
from campusflow.operators.common import hour_of
from campusflow.sources.schemas import ASSIGNMENTS
from campusflow.sources.tables import Tables
from campusflow.streaming.snapshots import (
    batch_path,
    changelog_writer,
    compact_changelog,
    latest_by_key,
    list_batches,
    run_all_available,
    run_available,
)

# ----------------------------------------------------------- transformations


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event id: the copy that arrived first.

    Among copies with the same earliest arrival, the smallest by (event_ts,
    kind, crn, term_code, party_key) wins, with a missing party last.
    """
    first = F.min(
        F.struct(
            F.col("ingest_ts"),
            F.col("event_ts"),
            F.col("kind"),
            F.col("crn"),
            F.col("term_code"),
            F.col("party_key").isNull().alias("_no_party"),
            F.col("party_key"),
        )
    ).alias("_first")
    return events.groupBy("event_id").agg(first).select(
        "event_id",
        F.col("_first.event_ts").alias("event_ts"),
        F.col("_first.ingest_ts").alias("ingest_ts"),
        F.col("_first.party_key").alias("party_key"),
        F.col("_first.term_code").alias("term_code"),
        F.col("_first.kind").alias("kind"),
        F.col("_first.crn").alias("crn"),
    )


SECTION_KEY = ["party_key", "term_code", "crn"]


def last_section_events(events: DataFrame) -> DataFrame:
    """State per (party_key, term_code, crn): the row with the latest event_ts.

    Ties go to the larger event id, then to the later kind by name.  All rows
    take part, so copies of one event that differ give the same state in
    whichever order they arrive.
    """
    return (
        events.where(F.col("party_key").isNotNull())
        .groupBy(*SECTION_KEY)
        .agg(F.max(F.struct("event_ts", "event_id", F.lower(F.col("kind")).alias("state"))).alias("_last"))
        .select(*SECTION_KEY, F.col("_last.state").alias("state"), F.col("_last.event_ts").alias("last_event_ts"))
    )


def section_event_counts(events: DataFrame) -> DataFrame:
    """Distinct event ids per (party_key, term_code, crn)."""
    return (
        events.where(F.col("party_key").isNotNull())
        .dropDuplicates([*SECTION_KEY, "event_id"])
        .groupBy(*SECTION_KEY)
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _folded(events: DataFrame) -> DataFrame:
    return events.withColumn("kind", F.lower(F.col("kind")))


def distinct_event_counts(events: DataFrame) -> DataFrame:
    """Distinct event ids per (term_code, kind folded to lower case)."""
    return (
        _folded(events)
        .dropDuplicates(["term_code", "kind", "event_id"])
        .groupBy("term_code", "kind")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def distinct_student_counts(events: DataFrame) -> DataFrame:
    """Distinct non-null students per (term_code, folded kind)."""
    return (
        _folded(events)
        .where(F.col("party_key").isNotNull())
        .dropDuplicates(["term_code", "kind", "party_key"])
        .groupBy("term_code", "kind")
        .agg(F.count(F.lit(1)).alias("students"))
    )


def utc_instant(local: Column) -> Column:
    """The instant whose UTC wall clock is ``local`` (a timestamp_ntz).

    Built from the fields, so no session time zone (DST gaps, half-hour
    offsets) can shift it.
    """
    return F.make_timestamp(
        F.year(local),
        F.month(local),
        F.dayofmonth(local),
        F.hour(local),
        F.minute(local),
        F.extract(F.lit("SECOND"), local),
        F.lit("UTC"),
    )


def hourly_counts(events: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Events per event-time hour; an hour closes ``lateness`` after its end.

    An event that arrived (``ingest_ts``) after its hour had closed is
    dropped.  This depends on the event alone, so a backfill that reads years
    in one batch drops the same events as a stream that ran all along.  The
    watermark (latest event time seen minus ``lateness``) only says when an
    hour can be emitted: events read in order of arrival, and none dated after
    its arrival, are never behind it.  Replays of an event count once, given a
    ``lateness`` of an hour or more.

    Watermarks need a zoned timestamp, so event time is taken as a UTC instant
    for them; its hour is the local hour, which is carried along and returned.
    """
    hour = hour_of(F.col("event_ts"))
    closes = hour + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {lateness}")
    return (
        events.where(F.col("ingest_ts") < closes)
        .select(
            "event_id",
            utc_instant(F.col("event_ts")).alias("_event_time"),
            hour.alias("_hour"),
            F.lower(F.col("kind")).alias("kind"),
        )
        .withWatermark("_event_time", lateness)
        .dropDuplicatesWithinWatermark(["event_id", "_hour", "kind"])
        .groupBy(F.window("_event_time", "1 hour").alias("w"), "_hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("kind") == "register", 1)).alias("registers"),
            F.count(F.when(F.col("kind") == "drop", 1)).alias("drops"),
        )
        .select(
            F.col("_hour").alias("hour_start"),
            (F.col("_hour") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
            "events",
            "registers",
            "drops",
        )
    )


# ------------------------------------------------------------------- runners

DEDUP_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("event_ts", TimestampNTZType()),
        StructField("ingest_ts", TimestampNTZType()),
        StructField("party_key", LongType()),
        StructField("term_code", StringType()),
        StructField("kind", StringType()),
        StructField("crn", StringType()),
    ]
)

_SECTION_FIELDS = [StructField("party_key", LongType()), StructField("term_code", StringType()), StructField("crn", StringType())]
STATE_SCHEMA = StructType(
    [*_SECTION_FIELDS, StructField("state", StringType()), StructField("last_event_ts", TimestampNTZType())]
)
SECTION_COUNT_SCHEMA = StructType([*_SECTION_FIELDS, StructField("events", LongType())])

EVENT_COUNT_SCHEMA = StructType(
    [StructField("term_code", StringType()), StructField("kind", StringType()), StructField("events", LongType())]
)
STUDENT_COUNT_SCHEMA = StructType(
    [StructField("term_code", StringType()), StructField("kind", StringType()), StructField("students", LongType())]
)

HOURLY_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampNTZType()),
        StructField("hour_end", TimestampNTZType()),
        StructField("events", LongType()),
        StructField("registers", LongType()),
        StructField("drops", LongType()),
    ]
)


def _current(spark: SparkSession, out: str, schema: StructType, keys: list[str]) -> DataFrame:
    """A drained change log's current rows; the log is compacted first, so the
    next reader opens one table and the batches that follow it."""
    compact_changelog(spark, out, schema, keys)
    return latest_by_key(spark, out, schema, keys)


def run_event_dedup(spark: SparkSession, events: DataFrame, work: str) -> DataFrame:
    """Drain the stream; each batch logs the event ids it added or improved.
    Returns one row per event id."""
    run_available(first_arrivals(events), f"{work}/checkpoint", changelog_writer(f"{work}/events"), output_mode="update")
    return _current(spark, f"{work}/events", DEDUP_SCHEMA, ["event_id"])


def run_latest_state(spark: SparkSession, events: DataFrame, work: str) -> DataFrame:
    """Two stateful queries (last event, distinct events) share the source;
    each section's current state and count are put side by side."""
    run_all_available(
        [
            (last_section_events(events), f"{work}/checkpoint_state", changelog_writer(f"{work}/state"), "update"),
            (section_event_counts(events), f"{work}/checkpoint_events", changelog_writer(f"{work}/events"), "update"),
        ]
    )
    state = _current(spark, f"{work}/state", STATE_SCHEMA, SECTION_KEY)
    counts = _current(spark, f"{work}/events", SECTION_COUNT_SCHEMA, SECTION_KEY)
    # One row of each side per key; grouping, unlike a join, also pairs null keys.
    both = state.unionByName(counts, allowMissingColumns=True).groupBy(*SECTION_KEY)
    return both.agg(
        F.max("state").alias("state"), F.max("last_event_ts").alias("last_event_ts"), F.max("events").alias("events")
    )


def run_registration_counts(spark: SparkSession, events_stream: DataFrame, work: str) -> DataFrame:
    """Two stateful queries (distinct events, distinct students) share the
    source; their current counts are put side by side per (term, kind)."""
    run_all_available(
        [
            (distinct_event_counts(events_stream), f"{work}/checkpoint_events", changelog_writer(f"{work}/events"), "update"),
            (
                distinct_student_counts(events_stream),
                f"{work}/checkpoint_students",
                changelog_writer(f"{work}/students"),
                "update",
            ),
        ]
    )
    keys = ["term_code", "kind"]
    events = _current(spark, f"{work}/events", EVENT_COUNT_SCHEMA, keys)
    students = _current(spark, f"{work}/students", STUDENT_COUNT_SCHEMA, keys)
    both = events.unionByName(students, allowMissingColumns=True).groupBy(*keys)
    return both.agg(F.max("events").alias("events"), F.coalesce(F.max("students"), F.lit(0).cast("bigint")).alias("students"))


def run_hourly_counts(spark: SparkSession, events: DataFrame, work: str, lateness: str = "2 hours") -> DataFrame:
    """Append closed hours batch by batch; each batch owns its own folder so a
    replay rewrites it.  Returns every hour closed so far."""
    out = f"{work}/hours"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out, batch_id))

    run_available(hourly_counts(events, lateness), f"{work}/checkpoint", write, output_mode="append")
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return spark.read.schema(HOURLY_SCHEMA).parquet(out).select(*HOURLY_SCHEMA.names)


def latest_assignments(spark: SparkSession, base: DataFrame, out: str, before_batch: int | None = None) -> DataFrame:
    """The snapshot of the last finished batch (before ``before_batch``, if given), or ``base``."""
    done = [i for i in list_batches(spark, out) if before_batch is None or i < before_batch]
    return spark.read.schema(ASSIGNMENTS).parquet(batch_path(out, done[-1])) if done else base


def reconcile_roster_on_events(
    spark: SparkSession,
    events: DataFrame,
    tables: Tables,
    work: str,
    sponsor_key: int = rs.SPONSOR_KEY,
    contract_num: int = rs.CONTRACT_NUM,
    schools: Sequence[str] = rs.LISTED_SCHOOLS,
    run_ts: datetime = datetime(2025, 1, 20),
) -> DataFrame:
    """Re-check the roster for each (student, term) an event names.

    Each micro-batch starts from the snapshot of the batch before it, plans
    changes for the keys its events name and writes the whole next
    assignments table under its batch id.  A replayed batch reads only
    earlier batches and rewrites its own snapshot.  Because reconciliation is
    idempotent per key, repeated, late or reordered events change nothing.
    Returns the assignments after the last batch.
    """
    out = f"{work}/assignments"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keys = batch.where(F.col("party_key").isNotNull()).select(*rs.KEY).distinct()
        current = latest_assignments(spark, tables["assignments"], out, before_batch=batch_id)
        plan = rs.roster_plan(
            tables["terms"],
            tables["learners"].join(keys, rs.KEY, "left_semi"),
            tables["parties"],
            current.join(keys, rs.KEY, "left_semi"),
            sponsor_key,
            contract_num,
            schools,
        )
        following = rs.reconcile_roster(current, plan, run_ts, sponsor_key, contract_num)
        following.write.mode("overwrite").parquet(batch_path(out, batch_id))

    run_available(events.select(*rs.KEY), f"{work}/checkpoint", on_batch, output_mode="append")
    return latest_assignments(spark, tables["assignments"], out)
