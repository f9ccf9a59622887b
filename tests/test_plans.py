"""Plan shape, output order, partition independence and extract slicing."""

from __future__ import annotations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from campusflow.functions.text import title_case
from campusflow.plans import catalog, payables, vendors
from campusflow.plans.reference_sql import CHECK_REGISTER_SQL, VENDOR_SPEND_SQL
from campusflow.sources.database import key_range_predicates
from campusflow.sources.tables import read_table
from tests.conftest import data_dir, duck, rows_of

# Jobs that write files or drain streams when called; their plans are covered elsewhere.
WRITING_JOBS = {
    "transit_pass_export",
    "transit_passes_by_attribute",
    "reconcile_roster",
    "consolidate_accounts",
    "consolidate_accounts_nested",
    "registration_event_dedup",
    "latest_registration_state_stream",
    "registration_counts_stream",
    "hourly_registration_counts_watermarked",
    "reconcile_roster_on_events",
    "transit_passes_from_ledger_stream",
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_register_order_matches_reference(spark):
    location = data_dir("sf0.01")
    got = [(r.Fund, r.bank_account_name, r.chk_number, r.inv_amt) for r in payables.check_register(spark, location).collect()]
    want = [(r[0], r[9], r[3], r[16]) for r in duck(location).sql(CHECK_REGISTER_SQL).fetchall()]
    assert got == want


def test_vendor_spend_order_matches_reference(spark):
    location = data_dir("sf0.01")
    got = [r.vendor_id for r in vendors.vendor_spend(spark, location).collect()]
    want = [r[0] for r in duck(location).sql(VENDOR_SPEND_SQL).fetchall()]
    assert got == want


def test_results_do_not_depend_on_partition_count(spark):
    location = data_dir("odd")
    names = ["fund_check_totals", "vendor_spend", "running_fee_balance", "roster_plan", "top_vendors_by_year"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {n: rows_of(catalog()[n](spark, location).collect()) for n in names}
        assert results["1"] == results["13"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_extract_slices_cover_every_row_once(spark):
    ledger = read_table(spark, data_dir("odd"), "ledger")
    hot = [r.party_key for r in ledger.groupBy("party_key").count().orderBy(F.desc("count")).limit(1).collect()]
    clauses = key_range_predicates("party_key", 1000, 10_000_000, 7, hot_keys=hot, split_column="tran_number", split_slices=4)
    tagged = None
    for i, clause in enumerate(clauses):
        part = ledger.where(F.expr(clause.replace("MOD(", "pmod("))).withColumn("_slice", F.lit(i))
        tagged = part if tagged is None else tagged.unionByName(part)
    assert rows_of(tagged.drop("_slice").collect()) == rows_of(ledger.collect())


def _reference_title(text: str | None) -> str | None:
    if text is None:
        return None
    return regex.sub(r"[\p{L}\p{N}]+", lambda m: m.group()[0].upper() + m.group()[1:].lower(), text)


# Letters (with accents), digits and separators of everyday text.
ALPHABET = "abcdefXYZ019 /-'.,\téÉçÇüÜñ&"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=60))
def test_title_case_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], StructType([StructField("s", StringType())]))
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == [_reference_title(t) for t in texts]


def test_register_pushes_dates_and_prunes_party_columns(spark):
    df = payables.check_register(spark, data_dir("sf0.01"))
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "GreaterThanOrEqual(check_date,2024-01-01T00:00)" in plan
    assert "LessThanOrEqual(check_date,2024-12-31T00:00)" in plan
    party_schemas = [line for line in plan.splitlines() if "parties.parquet" in line]
    assert party_schemas
    for line in party_schemas:
        read_schema = line.split("ReadSchema:")[-1]
        assert "addresses" not in read_schema and "vendor_profiles" not in read_schema and "emails" not in read_schema


def test_register_counts_only_lines_of_the_period_and_gap_needs_no_sort(spark):
    plan = payables.check_register(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    # Checks restrict payments, which restrict lines: once for the subtotal and once for the detail.
    assert plan.count("Join LeftSemi, (invoice_code") == 2
    gap = payables.register_bank_gap(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort [" not in gap
