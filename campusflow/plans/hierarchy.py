"""Runnable course-site account consolidation jobs over ``location``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import hierarchy as hy
from campusflow.session import run_dir
from campusflow.sources.schemas import LMS_NODES
from campusflow.sources.sinks import write_snapshot
from campusflow.sources.tables import read_table


def _capture(spark: SparkSession, location: str, out: str) -> DataFrame:
    """Copy the whole tree before any change and work from the copy, so a
    tree that changes while the job runs cannot disturb it."""
    write_snapshot(read_table(spark, location, "lms_nodes"), f"{out}/before")
    return spark.read.schema(LMS_NODES).parquet(f"{out}/before")


def _consolidate(
    spark: SparkSession, location: str, out: str | None, root_id: int, protected: Sequence[str], nested: bool, job: str
) -> DataFrame:
    out = out or run_dir(spark, job)
    nodes = _capture(spark, location, out)
    removable = hy.removable_accounts(nodes, root_id, protected)
    if nested:
        moves = hy.courses_under_subtree(nodes, removable, root_id).select("node_id", F.col("top_account").alias("from_account"))
    else:
        moves = hy.courses_to_move(nodes, removable)
    # The moves feed both the next tree and the log: write them once.
    write_snapshot(moves, f"{out}/moves")
    moves = spark.read.parquet(f"{out}/moves")
    next_tree, log = hy.consolidate(nodes, moves, removable, root_id)
    write_snapshot(next_tree, f"{out}/tree")
    write_snapshot(log, f"{out}/log")
    return spark.read.schema(LMS_NODES).parquet(f"{out}/tree")


def consolidate_accounts(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    root_id: int = hy.ROOT_ID,
    protected: Sequence[str] = hy.PROTECTED_PHRASES,
) -> DataFrame:
    """Move direct courses of removable sub-accounts to the root, drop the
    emptied sub-accounts; writes the next tree and the outcome log."""
    return _consolidate(spark, location, out, root_id, protected, False, "consolidate_accounts")


def consolidate_accounts_nested(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    root_id: int = hy.ROOT_ID,
    protected: Sequence[str] = hy.PROTECTED_PHRASES,
) -> DataFrame:
    """As ``consolidate_accounts`` but moving courses at any depth below them."""
    return _consolidate(spark, location, out, root_id, protected, True, "consolidate_accounts_nested")


def consolidation_log(
    spark: SparkSession, location: str, root_id: int = hy.ROOT_ID, protected: Sequence[str] = hy.PROTECTED_PHRASES
) -> DataFrame:
    """One outcome row per course move and account drop the consolidation would make."""
    nodes = read_table(spark, location, "lms_nodes")
    removable = hy.removable_accounts(nodes, root_id, protected)
    return hy.consolidate(nodes, hy.courses_to_move(nodes, removable), removable, root_id)[1]


def removable_accounts(
    spark: SparkSession, location: str, root_id: int = hy.ROOT_ID, protected: Sequence[str] = hy.PROTECTED_PHRASES
) -> DataFrame:
    """Direct root sub-accounts whose names contain no protected phrase."""
    return hy.removable_accounts(read_table(spark, location, "lms_nodes"), root_id, protected)


def courses_to_move(
    spark: SparkSession, location: str, root_id: int = hy.ROOT_ID, protected: Sequence[str] = hy.PROTECTED_PHRASES
) -> DataFrame:
    """Courses owned directly by a removable sub-account, with the account they leave."""
    nodes = read_table(spark, location, "lms_nodes")
    return hy.courses_to_move(nodes, hy.removable_accounts(nodes, root_id, protected))


def courses_under_subtree(
    spark: SparkSession, location: str, root_id: int = hy.ROOT_ID, protected: Sequence[str] = hy.PROTECTED_PHRASES
) -> DataFrame:
    """Courses at any depth below a removable sub-account, with that account and the depth."""
    nodes = read_table(spark, location, "lms_nodes")
    return hy.courses_under_subtree(nodes, hy.removable_accounts(nodes, root_id, protected), root_id)


def account_depths(spark: SparkSession, location: str, root_id: int = hy.ROOT_ID) -> DataFrame:
    """Depth and top-level branch of every account reachable from the root."""
    return hy.account_depths(read_table(spark, location, "lms_nodes"), root_id)


def subtree_course_counts(spark: SparkSession, location: str, root_id: int = hy.ROOT_ID) -> DataFrame:
    """Direct and whole-subtree course counts of every account reachable from the root."""
    return hy.subtree_course_counts(read_table(spark, location, "lms_nodes"), root_id)


def dangling_lms_nodes(spark: SparkSession, location: str, root_id: int = hy.ROOT_ID) -> DataFrame:
    """Nodes whose owner is missing, absent or a course."""
    return hy.dangling_nodes(read_table(spark, location, "lms_nodes"), root_id)
