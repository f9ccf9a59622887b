"""Writing jobs end to end: files, retries and snapshots."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from campusflow.plans import hierarchy, roster, transit
from campusflow.sources.sinks import read_history
from tests.conftest import data_dir, rows_of


def test_transit_export_retry_keeps_one_history(spark, workdir):
    location = data_dir("sf0.01")
    first = transit.transit_pass_export(spark, location, out=workdir)
    passes = rows_of(first.collect())
    again = transit.transit_pass_export(spark, location, out=workdir)
    assert rows_of(again.collect()) == passes
    history = read_history(spark, f"{workdir}/history")
    assert rows_of(history.select("cardnumber").collect()) == passes
    assert history.select("run_id").distinct().count() == 1
    for part in glob.glob(os.path.join(workdir, "allowlist", "part-*")):
        with open(part, "rb") as fh:
            data = fh.read()
        assert data == b"" or (data.endswith(b"\r\n") and b"\n" not in data.replace(b"\r\n", b""))


def test_roster_job_writes_plan_and_refuses_overwrite(spark, workdir):
    location = data_dir("sf0.001")
    nxt = roster.reconcile_roster(spark, location, out=workdir)
    assert nxt.count() >= spark.read.parquet(f"{location}/assignments.parquet").count()
    plan = spark.read.parquet(f"{workdir}/plan")
    assert rows_of(plan.collect()) == rows_of(roster.roster_plan(spark, location).collect())
    with pytest.raises(AnalysisException):
        roster.reconcile_roster(spark, location, out=workdir)


def test_consolidation_job_outputs(spark, workdir):
    location = data_dir("sf0.001")
    tree = hierarchy.consolidate_accounts(spark, location, out=workdir)
    before = spark.read.parquet(f"{workdir}/before")
    log = spark.read.parquet(f"{workdir}/log")
    courses = "node_type = 'course'"
    assert tree.where(courses).count() == before.where(courses).count()
    dropped = {r.id for r in log.where("entity = 'account' AND status = 'done'").collect()}
    assert dropped.isdisjoint({r.node_id for r in tree.collect()})
    assert dropped.isdisjoint({r.parent_id for r in tree.collect()})


def test_strict_roster_job_soft_deletes_orphans(spark, workdir):
    location = data_dir("sf0.01")
    nxt = roster.reconcile_roster(spark, location, out=workdir, strict=True)
    plan = {(r.party_key, r.term_code): r.action for r in spark.read.parquet(f"{workdir}/plan").collect()}
    assert "orphan" not in plan.values() and "insert_deleted" not in plan.values()
    deleted = {(r.party_key, r.term_code) for r in nxt.collect() if r.sponsor_key == 1002 and r.contract_num == 20001 and r.del_ind == "D"}
    assert {k for k, a in plan.items() if a == "soft_delete"} <= deleted
