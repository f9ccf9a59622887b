"""Transit passes, exports and ledger reports on small hand-built tables."""

from __future__ import annotations

import glob
import os
from datetime import datetime
from decimal import Decimal

from campusflow.operators import transit as tr
from campusflow.sources import sinks
from campusflow.sources.schemas import CARDS, CODE_VALUES, LEARNERS, LEDGER, PARTIES, TERMS

AS_OF = datetime(2025, 1, 20)
D = Decimal


def _terms(spark):
    return spark.createDataFrame(
        [
            ("202510", "Spring", datetime(2025, 1, 15), datetime(2025, 5, 31), "Y", datetime(2025, 1, 6), datetime(2025, 6, 1), None),
            ("202430", "Fall", datetime(2024, 8, 20), datetime(2024, 12, 20), "Y", datetime(2024, 8, 13), AS_OF, None),
            ("202420", "Summer", datetime(2024, 6, 1), datetime(2024, 8, 1), "Y", None, None, None),
            ("999999", "Sentinel", datetime(2000, 1, 1), datetime(2099, 1, 1), None, None, None, None),
        ],
        TERMS,
    )


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(p, n, t, code, D(a), datetime(2025, 1, 1, 8, n % 60), "x") for (p, n, t, code, a) in rows], LEDGER
    )


def test_active_terms(spark):
    terms = _terms(spark)
    assert sorted(r.term_code for r in tr.active_pass_terms(terms, AS_OF).collect()) == ["202430", "202510"]
    assert [r.term_code for r in tr.active_terms_with_lead(terms, datetime(2025, 1, 8)).collect()] == ["202510"]


def test_net_fee_payers_net_per_term(spark):
    ledger = _ledger(
        spark,
        [
            (1, 1, "202510", "TBUS", "30"),
            (1, 2, "202510", "TBUS", "-30"),
            (2, 3, "202510", "TBUS", "30"),
            (2, 4, "202430", "TBUS", "-60"),
            (3, 5, "202510", "tbus", "30"),
            (4, 6, "202510", "TBUS ", "30"),
            (5, 7, "202420", "TBUS", "30"),
            (6, 8, "202510", "TBUS", "22"),
            (6, 8, "202510", "TBUS", "22"),
        ],
    )
    active = tr.active_pass_terms(_terms(spark), AS_OF)
    got = {(r.party_key, r.term_code): r.net_amount for r in tr.net_fee_payers(ledger, active).collect()}
    assert got == {(2, "202510"): D("30.00"), (6, "202510"): D("44.00")}
    repeated = {(r.party_key, r.term_code): (r.repeated_total, r.positive) for r in tr.ledger_by_active_term(ledger, active).collect()}
    assert repeated[(2, "202510")] == (D("60.00"), True) and repeated[(1, "202510")] == (D("0.00"), False)


def test_passes_keep_duplicate_issues(spark):
    parties = spark.createDataFrame([(2, "K00001234", "P", None, None, None, None, None, None, None)], PARTIES)
    cards = spark.createDataFrame(
        [
            ("1234", "600100001234", "00", AS_OF),
            ("1234", "600100001234", "01", AS_OF),
            ("1234", None, "02", AS_OF),
            ("999", "600100000999", "00", AS_OF),
        ],
        CARDS,
    )
    ledger = _ledger(spark, [(2, 1, "202510", "TBUS", "30")])
    got = sorted(r.cardnumber for r in tr.transit_passes(_terms(spark), ledger, parties, cards, AS_OF).collect())
    assert got == ["7210000123401", "7210000123401", "7210000123402"]


def test_passes_by_attribute_are_distinct(spark):
    parties = spark.createDataFrame(
        [(2, "K00001234", "P", None, None, None, None, None, None, None), (3, "K00000999", "P", None, None, None, None, None, None, None)],
        PARTIES,
    )
    learners = spark.createDataFrame([(2, "202510", "Y", ["MTDB"]), (3, "202510", "Y", ["mtdb"])], LEARNERS)
    codes = spark.createDataFrame([("MTDWL", "K00001234", None), ("MTDWL", " K00000999", None)], CODE_VALUES)
    cards = spark.createDataFrame(
        [("1234", "600100001234", "00", AS_OF), ("1234", "600100001234", "01", AS_OF), ("999", "600100000999", "00", AS_OF)],
        CARDS,
    )
    got = sorted(
        r.cardnumber
        for r in tr.transit_passes_by_attribute(_terms(spark), learners, parties, cards, codes, AS_OF).collect()
    )
    assert got == ["7210000123401"]


def test_allowlist_bytes_and_history_retry(spark, workdir):
    from pyspark.sql.types import StringType, StructField, StructType

    passes = spark.createDataFrame([("7210000123401",)], StructType([StructField("cardnumber", StringType())]))
    sinks.write_allowlist(passes, f"{workdir}/allowlist", single_file=True)
    parts = glob.glob(os.path.join(workdir, "allowlist", "part-*"))
    assert len(parts) == 1
    with open(parts[0], "rb") as fh:
        assert fh.read() == b"7210000123401\r\n"
    run1, run2 = datetime(2025, 1, 20), datetime(2025, 1, 21)
    sinks.append_history(passes, f"{workdir}/history", run1)
    sinks.append_history(passes, f"{workdir}/history", run1)
    sinks.append_history(passes, f"{workdir}/history", run2)
    history = sinks.read_history(spark, f"{workdir}/history").collect()
    assert sorted((r.run_ts, r.cardnumber) for r in history) == [(run1, "7210000123401"), (run2, "7210000123401")]
    sinks.append_history(passes.limit(0), f"{workdir}/history", run1)  # a retry without payers
    history = sinks.read_history(spark, f"{workdir}/history").collect()
    assert [(r.run_ts, r.cardnumber) for r in history] == [(run2, "7210000123401")]


def test_running_balance_ties_share_a_value(spark):
    t = datetime(2025, 1, 2, 9)
    ledger = spark.createDataFrame(
        [
            (1, 1, "202510", "TBUS", D("10"), datetime(2025, 1, 1), "x"),
            (1, 2, "202510", "TBUS", D("5"), t, "x"),
            (1, 2, "202510", "TBUS", D("5"), t, "x"),
            (1, 3, "202510", "TBUS", D("-20"), t, "x"),
            (1, 4, "202510", "PARK", D("99"), t, "x"),
            (1, 5, "202510", "TBUS", D("1"), datetime(2025, 1, 3), "x"),
        ],
        LEDGER,
    )
    got = sorted((r.tran_number, r.running) for r in tr.running_fee_balance(ledger).collect())
    assert got == [(1, D("10.00")), (2, D("20.00")), (2, D("20.00")), (3, D("0.00")), (5, D("1.00"))]


def test_student_balances_law(spark):
    ledger = _ledger(spark, [(1, 1, "T", "TUIT", "100"), (1, 2, "T", "PAYC", "-40"), (1, 3, "T", "BOOK", "0")])
    row = tr.student_term_balances(ledger).collect()[0]
    assert (row.balance, row.charges, row.credits, row.rows) == (D("60.00"), D("100.00"), D("-40.00"), 3)
    assert row.balance == row.charges + row.credits


def test_allowlist_keeps_spaces_of_pass_numbers(spark, workdir):
    numbers = ["7210000000101 ", " 7210000000201", "72100000003 1"]
    sinks.write_allowlist(spark.createDataFrame([(n,) for n in numbers], sinks.ALLOWLIST_SCHEMA), workdir)
    assert sorted(r.cardnumber for r in sinks.read_allowlist(spark, workdir).collect()) == sorted(numbers)
