"""Course-site account tree: consolidation of root sub-accounts.

The tree is an adjacency table ``lms_nodes(node_id, node_type, parent_id,
name, workflow_state)`` of accounts and courses.  Consolidation moves the
courses of unprotected root sub-accounts to the root and drops those
sub-accounts when nothing hangs under them any more.  Every change is a
join against the whole table, so it is planned once instead of one remote
call per course.

Walking the tree uses a recursive CTE over account nodes only (courses are
leaves and are joined afterwards), starting at the root and following
child links, so nodes whose parent chain loops or hits a missing parent are
never reached and the recursion ends after the tree's depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.session import shared_dir

ROOT_ID = 1
# Sub-accounts whose names contain one of these phrases are never consolidated.
PROTECTED_PHRASES: tuple[str, ...] = ("Manually-Created Courses", "DemoShell DemoShell")
ACCOUNT, COURSE = "account", "course"
NODE_COLUMNS = ("node_id", "node_type", "parent_id", "name", "workflow_state")


def _accounts(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("node_type") == ACCOUNT)


def _courses(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("node_type") == COURSE)


def _unprotected(name: Column, protected: Sequence[str]) -> Column:
    cond = F.lit(True)
    for phrase in protected:
        cond = cond & ~F.coalesce(name.contains(phrase), F.lit(False))
    return cond


def removable_accounts(
    nodes: DataFrame, root_id: int = ROOT_ID, protected: Sequence[str] = PROTECTED_PHRASES
) -> DataFrame:
    """Direct sub-accounts of the root whose names contain no protected
    phrase (exact, case-sensitive substrings; a missing name has none)."""
    return _accounts(nodes).where(
        (F.col("parent_id") == root_id) & _unprotected(F.col("name"), protected)
    ).select("node_id", "name")


def courses_to_move(nodes: DataFrame, removable: DataFrame) -> DataFrame:
    """Courses owned directly by a removable account, whatever their state."""
    return _courses(nodes).join(
        removable.select(F.col("node_id").alias("parent_id")), "parent_id", "left_semi"
    ).select("node_id", F.col("parent_id").alias("from_account"))


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def account_tree(nodes: DataFrame, root_id: int = ROOT_ID) -> DataFrame:
    """Every account reachable from the root through account parents.

    Columns: ``node_id``, ``depth`` (0 for the root) and ``branch`` (the root
    child on the way down; NULL for the root).

    Each account points to an ancestor and each round doubles the distance,
    so a tree of any depth takes the logarithm of its depth in rounds.
    Accounts under a missing parent drop out; those in a loop never reach the
    root and are left when the distance exceeds the number of accounts.
    """
    accounts = _accounts(nodes).select("node_id", "parent_id")
    root = accounts.where(F.col("node_id") == root_id).select(
        "node_id", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("branch")
    )
    if root.isEmpty():
        return root
    at_root = F.col("up") == root_id
    # ``below`` is the last account before ``up`` on the way to the root.
    pointers = _kept(
        accounts.where((F.col("node_id") != root_id) & F.col("parent_id").isNotNull()).select(
            "node_id", F.col("parent_id").alias("up"), F.lit(1).cast("bigint").alias("depth"), F.col("node_id").alias("below")
        )
    )
    total, distance = pointers.count(), 1
    while distance <= total and not pointers.where(~at_root).isEmpty():
        further = pointers.select(
            F.col("node_id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("below").alias("_below")
        )
        moved = pointers.where(~at_root).join(further, "up").select(
            "node_id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_below").alias("below")
        )
        pointers = _kept(pointers.where(at_root).unionByName(moved))
        distance *= 2
    reached = pointers.where(at_root).select("node_id", "depth", F.col("below").alias("branch"))
    return root.unionByName(reached)


def account_depths(nodes: DataFrame, root_id: int = ROOT_ID) -> DataFrame:
    return account_tree(nodes, root_id).select("node_id", F.col("depth").cast("int").alias("depth"), "branch")


def subtree_course_counts(nodes: DataFrame, root_id: int = ROOT_ID) -> DataFrame:
    """Direct and whole-subtree course counts of every reachable account.

    Round by round, an account adds the sums of the accounts exactly 1, 2, 4,
    ... levels below it, each of which covers as many levels itself.
    """
    per_parent = _courses(nodes).groupBy(F.col("parent_id").alias("node_id")).agg(F.count(F.lit(1)).alias("_n"))
    parents = _accounts(nodes).select("node_id", F.col("parent_id").alias("up"))
    direct = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    sums = _kept(
        account_tree(nodes, root_id).select("node_id").join(parents, "node_id").join(per_parent, "node_id", "left").select(
            "node_id",
            F.when(F.col("node_id") != root_id, F.col("up")).alias("up"),
            direct.alias("direct_courses"),
            direct.alias("subtree_courses"),
        )
    )
    while not sums.where(F.col("up").isNotNull()).isEmpty():
        below = sums.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("node_id"))
        below = below.agg(F.sum("subtree_courses").alias("_more"))
        further = sums.select(F.col("node_id").alias("up"), F.col("up").alias("_up"))
        sums = _kept(
            sums.join(further, "up", "left").join(below, "node_id", "left").select(
                "node_id",
                F.col("_up").alias("up"),
                "direct_courses",
                (F.col("subtree_courses") + F.coalesce(F.col("_more"), F.lit(0))).alias("subtree_courses"),
            )
        )
    return sums.select("node_id", "direct_courses", "subtree_courses")


def courses_under_subtree(
    nodes: DataFrame, removable: DataFrame, root_id: int = ROOT_ID
) -> DataFrame:
    """Courses at any depth below a removable root sub-account.

    ``depth`` counts parent steps from the course up to that sub-account
    (1 for a direct course).
    """
    tree = account_tree(nodes, root_id).join(
        removable.select(F.col("node_id").alias("branch")), "branch", "left_semi"
    )
    return _courses(nodes).join(
        tree.select(F.col("node_id").alias("parent_id"), "branch", "depth"), "parent_id"
    ).select("node_id", F.col("branch").alias("top_account"), F.col("depth").cast("int").alias("depth"))


def apply_moves(nodes: DataFrame, moves: DataFrame, root_id: int = ROOT_ID) -> DataFrame:
    """Re-parent the moved courses to the root."""
    moved = moves.select("node_id", F.lit(True).alias("_moved"))
    return nodes.join(moved, "node_id", "left").select(
        "node_id",
        "node_type",
        F.when(F.col("_moved"), F.lit(root_id).cast("bigint")).otherwise(F.col("parent_id")).alias("parent_id"),
        "name",
        "workflow_state",
    )


def drop_outcomes(moved_nodes: DataFrame, removable: DataFrame) -> DataFrame:
    """For each removable account, how many nodes still name it as parent."""
    children = (
        moved_nodes.where(F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("node_id"))
        .agg(F.count(F.lit(1)).alias("children"))
    )
    return removable.select("node_id").join(children, "node_id", "left").select(
        "node_id", F.coalesce(F.col("children"), F.lit(0)).alias("children")
    )


def consolidate(nodes: DataFrame, moves: DataFrame, removable: DataFrame, root_id: int = ROOT_ID) -> tuple[DataFrame, DataFrame]:
    """(next tree, outcome log) after moving ``moves`` and dropping what can go.

    A removable account is dropped only if no node names it as parent after
    the moves; otherwise it stays and is logged as refused.  A refusal does
    not stop any other move or drop.
    """
    moved_nodes = apply_moves(nodes, moves, root_id)
    outcomes = drop_outcomes(moved_nodes, removable)
    dropped = outcomes.where(F.col("children") == 0).select("node_id")
    next_tree = moved_nodes.join(dropped, "node_id", "left_anti").select(*NODE_COLUMNS)
    log = consolidation_log(moves, outcomes)
    return next_tree, log


def consolidation_log(moves: DataFrame, outcomes: DataFrame) -> DataFrame:
    course_rows = moves.select(
        F.lit(COURSE).alias("entity"),
        F.col("node_id").alias("id"),
        F.lit("move").alias("action"),
        F.lit("done").alias("status"),
        F.lit(None).cast("string").alias("reason"),
    )
    refused = F.col("children") > 0
    account_rows = outcomes.select(
        F.lit(ACCOUNT).alias("entity"),
        F.col("node_id").alias("id"),
        F.lit("delete").alias("action"),
        F.when(refused, F.lit("refused")).otherwise(F.lit("done")).alias("status"),
        F.when(refused, F.format_string("account still has %d child node(s)", F.col("children"))).alias("reason"),
    )
    return course_rows.unionByName(account_rows)


def dangling_nodes(nodes: DataFrame, root_id: int = ROOT_ID) -> DataFrame:
    """Nodes (other than the root) whose owner is absent, missing or a course."""
    owners = nodes.select(F.col("node_id").alias("parent_id"), F.col("node_type").alias("_owner_type"))
    rows = nodes.where(F.col("node_id") != root_id).join(owners, "parent_id", "left")
    problem = (
        F.when(F.col("parent_id").isNull(), F.lit("no parent"))
        .when(F.col("_owner_type").isNull(), F.lit("missing parent"))
        .when(F.col("_owner_type") == COURSE, F.lit("course parent"))
    )
    return rows.select("node_id", "node_type", "parent_id", problem.alias("problem")).where(F.col("problem").isNotNull())
