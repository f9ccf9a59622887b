"""Account consolidation on a small tree."""

from __future__ import annotations

from campusflow.operators import hierarchy as hy
from campusflow.sources.schemas import LMS_NODES
from campusflow.sources.tables import read_hierarchy
from tests.conftest import rows_of


def _tree(spark):
    a, c = "account", "course"
    rows = [
        (1, a, None, "Root", "active"),
        (2, a, 1, "Math", "active"),
        (3, a, 1, "Manually-Created Courses", "active"),
        (4, a, 1, "Arts", "active"),
        (5, a, 4, "Dance", "active"),
        (6, a, 5, "Ballet", "active"),
        (7, a, 1, "manually-created courses", "active"),
        (8, a, 1, None, "active"),
        (9, a, 99, "Orphan Account", "active"),
        (10, a, 11, "Loop A", "active"),
        (11, a, 10, "Loop B", "active"),
        (101, c, 2, "Algebra", "available"),
        (102, c, 3, "Sandbox", "available"),
        (103, c, 4, "Painting", "deleted"),
        (104, c, 5, "Jazz", "available"),
        (105, c, 6, "Pointe", "available"),
        (106, c, 9, "Lost", "available"),
        (107, c, 101, "Under a course", "available"),
        (108, c, None, "No parent", "available"),
    ]
    return spark.createDataFrame(rows, LMS_NODES)


def test_removable_and_moves(spark):
    nodes = _tree(spark)
    removable = hy.removable_accounts(nodes)
    assert sorted(r.node_id for r in removable.collect()) == [2, 4, 7, 8]
    moves = sorted((r.node_id, r.from_account) for r in hy.courses_to_move(nodes, removable).collect())
    assert moves == [(101, 2), (103, 4)]


def test_consolidate_direct_courses(spark):
    nodes = _tree(spark)
    removable = hy.removable_accounts(nodes)
    nxt, log = hy.consolidate(nodes, hy.courses_to_move(nodes, removable), removable)
    tree = {r.node_id: r.parent_id for r in nxt.collect()}
    assert tree[101] == 1 and tree[103] == 1
    assert 2 not in tree and 7 not in tree and 8 not in tree and 4 in tree
    status = {(r.entity, r.id): r.status for r in log.collect()}
    assert status == {
        ("course", 101): "done",
        ("course", 103): "done",
        ("account", 2): "done",
        ("account", 4): "refused",
        ("account", 7): "done",
        ("account", 8): "done",
    }
    courses_before = nodes.where("node_type = 'course'").count()
    assert nxt.where("node_type = 'course'").count() == courses_before


def test_nested_consolidation_and_depths(spark):
    nodes = _tree(spark)
    removable = hy.removable_accounts(nodes)
    under = sorted((r.node_id, r.top_account, r.depth) for r in hy.courses_under_subtree(nodes, removable).collect())
    assert under == [(101, 2, 1), (103, 4, 1), (104, 4, 2), (105, 4, 3)]
    moves = hy.courses_under_subtree(nodes, removable).select("node_id")
    nxt, _ = hy.consolidate(nodes, moves, removable)
    tree = {r.node_id: r.parent_id for r in nxt.collect()}
    assert tree[105] == 1 and 4 in tree and 5 in tree and 6 in tree
    depths = {r.node_id: (r.depth, r.branch) for r in hy.account_depths(nodes).collect()}
    assert depths == {1: (0, None), 2: (1, 2), 3: (1, 3), 4: (1, 4), 5: (2, 4), 6: (3, 4), 7: (1, 7), 8: (1, 8)}


def test_subtree_counts_and_dangling(spark):
    nodes = _tree(spark)
    counts = {r.node_id: (r.direct_courses, r.subtree_courses) for r in hy.subtree_course_counts(nodes).collect()}
    assert counts[1] == (0, 5) and counts[4] == (1, 3) and counts[6] == (1, 1) and counts[8] == (0, 0)
    dangling = {r.node_id: r.problem for r in hy.dangling_nodes(nodes).collect()}
    assert dangling == {9: "missing parent", 107: "course parent", 108: "no parent"}


def test_hierarchy_export_round_trip(spark, workdir):
    nodes = _tree(spark)
    nodes.write.json(f"{workdir}/nodes_json")
    nodes.write.parquet(f"{workdir}/nodes_parquet")
    assert rows_of(read_hierarchy(spark, f"{workdir}/nodes_json", "json").collect()) == rows_of(nodes.collect())
    assert rows_of(read_hierarchy(spark, f"{workdir}/nodes_parquet").collect()) == rows_of(nodes.collect())


def test_deep_chain_loop_and_missing_parent(spark):
    chain = [(1, "account", None)] + [(i, "account", i - 1) for i in range(2, 1002)]
    rows = chain + [(5000, "account", 5001), (5001, "account", 5000), (6000, "account", 9999), (7000, "course", 1001)]
    nodes = spark.createDataFrame([(i, t, p, f"n{i}", "active") for i, t, p in rows], "node_id long, node_type string, parent_id long, name string, workflow_state string")
    depths = {r.node_id: (r.depth, r.branch) for r in hy.account_depths(nodes).collect()}
    assert depths == {1: (0, None)} | {i: (i - 1, 2) for i in range(2, 1002)}
    counts = {r.node_id: (r.direct_courses, r.subtree_courses) for r in hy.subtree_course_counts(nodes).collect()}
    assert counts == {i: (int(i == 1001), 1) for i in range(1, 1002)}
