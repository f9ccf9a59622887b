"""Accounts-payable reports on small hand-built tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from campusflow.operators import payables as ap
from campusflow.sources.schemas import CHECKS, CODE_VALUES, INVOICE_LINES, INVOICE_PAYMENTS, PARTIES

D = Decimal
D_FROM, D_TO = datetime(2024, 1, 1), datetime(2024, 12, 31)


def _line(code, seq, fund, desc, qty="1", price="10"):
    return (code, seq, fund, desc, None, None, D(qty), D(price), None, None, None)


def test_fund_subtotal_counts_invoice_once_per_line(spark):
    pay = spark.createDataFrame([("I1", "C1", None, "Acme", None, "N", D("100.00"))], INVOICE_PAYMENTS)
    lines = spark.createDataFrame(
        [_line("I1", 1, "11000", "a"), _line("I1", 2, "11500", "b"), _line("I1", 3, "12000", "c")], INVOICE_LINES
    )
    plain = {(r.fund, r.check_num): r.amount for r in ap.fund_check_totals(pay, lines).collect()}
    once = {(r.fund, r.check_num): r.amount for r in ap.fund_check_totals(pay, lines, count_once=True).collect()}
    assert plain == {("Unrestricted General Fund", "C1"): D("200.00"), ("Restricted General Fund", "C1"): D("100.00")}
    assert once == {("Unrestricted General Fund", "C1"): D("100.00"), ("Restricted General Fund", "C1"): D("100.00")}


def test_repeated_payment_rows_count_again_unless_count_once(spark):
    row = ("I1", "C1", None, "Acme", None, "N", D("10.00"))
    pay = spark.createDataFrame([row, row], INVOICE_PAYMENTS)
    lines = spark.createDataFrame([_line("I1", 1, "11000", "a"), _line("I1", 2, None, "b")], INVOICE_LINES)
    plain = ap.fund_check_totals(pay, lines).collect()
    once = ap.fund_check_totals(pay, lines, count_once=True).collect()
    assert [(r.fund, r.amount) for r in plain] == [("Unrestricted General Fund", D("20.00"))]
    assert [(r.fund, r.amount) for r in once] == [("Unrestricted General Fund", D("10.00"))]


def _banks(spark):
    return spark.createDataFrame([("BANK", "B0", "Main"), ("BANK", "B1", "Void Only"), ("STAT", "B0", "x")], CODE_VALUES)


def test_bank_totals_live_checks_in_period_only(spark):
    checks = spark.createDataFrame(
        [
            ("01", "B0", datetime(2024, 3, 1), D("10.00"), None, None),
            ("02", "B0", datetime(2024, 3, 2), D("5.00"), "N", None),
            ("03", "B1", datetime(2024, 3, 2), D("7.00"), "Y", datetime(2024, 3, 3)),
            ("04", "B0", datetime(2024, 12, 31), D("1.00"), None, None),
            ("05", "B0", datetime(2024, 12, 31, 9), D("100.00"), None, None),
            ("06", "B9", datetime(2024, 6, 1), D("3.00"), None, None),
        ],
        CHECKS,
    )
    got = [tuple(r) for r in ap.bank_totals(checks, _banks(spark), D_FROM, D_TO).collect()]
    assert got == [("B0", "Main", D("11.00"), 2)]


def test_register_keeps_voids_masks_refunds_and_sorts(spark):
    checks = spark.createDataFrame(
        [
            ("01", "B0", datetime(2024, 3, 1), D("10.00"), None, None),
            ("02", "B0", datetime(2024, 3, 1), D("5.00"), "Y", datetime(2024, 3, 9)),
            ("03", "B1", datetime(2024, 3, 1), D("5.00"), "Y", None),
        ],
        CHECKS,
    )
    pay = spark.createDataFrame(
        [
            ("I1", "01", 7, None, None, None, D("10.00")),
            ("I2", "02", None, "One Time Co", None, None, D("5.00")),
            ("S3", "01", 7, None, None, None, D("1.00")),
            ("I4", "03", 7, None, None, None, D("5.00")),
        ],
        INVOICE_PAYMENTS,
    )
    lines = spark.createDataFrame(
        [
            _line("I1", 1, "11000", "parent PLUS refund", "1", "4"),
            _line("I1", 2, "12000", "REFUND AND/OR FINANCIAL AID fall"),
            _line("I1", 3, "11000", None),
            _line("I1", 4, "71000", "trust"),
            _line("I2", 1, "30000", "o'brien supplies", "1", "5"),
            _line("I1", 5, "11000", "books", "1", "2"),
            _line("S3", 1, "11000", "refund"),
            _line("I4", 1, "11000", "void bank"),
        ],
        INVOICE_LINES,
    )
    parties = spark.createDataFrame(
        [(7, "V00000007", "C", "Vendor Seven", "NAME NOT FOUND...", None, None, None, None, None)], PARTIES
    )
    rows = ap.check_register(checks, pay, lines, _banks(spark), parties, D_FROM, D_TO).collect()
    got = [(r.Fund, r.fabinvh_code, r.farinva_seq_num, r.vendor_name, r.inv_amt, r.inv_description, r.bank_totals) for r in rows]
    assert got == [
        ("Unrestricted General Fund", "I1", 5, None, D("2.00"), "Books", D("10.00")),
        ("Unrestricted General Fund", "I1", 1, "Student Refund And/Or Financial Aid", D("4.00"), "Parent Plus Refund", D("10.00")),
        ("Special Revenue Funds", "I2", 1, "One Time Co", D("5.00"), "O'Brien Supplies", D("10.00")),
    ]
    assert rows[0].chk_check_amount == D("31.00")  # the S-invoice line counts in the subtotal
    assert rows[2].check_status == "Y" and rows[2].void_date == datetime(2024, 3, 9)
    assert {r.checkrun_run for r in rows} == {"na"} and {r.address for r in rows} == {" "}


def test_reused_check_numbers_cross_match(spark):
    checks = spark.createDataFrame(
        [("01", "B0", datetime(2024, 3, 1), D("1.00"), None, None), ("01", "B1", datetime(2024, 3, 1), D("2.00"), None, None)],
        CHECKS,
    )
    pay = spark.createDataFrame([("I1", "01", None, "x", None, None, D("1.00"))] * 2, INVOICE_PAYMENTS)
    assert ap.paid_lines(checks.join(pay, "check_num"), spark.createDataFrame([_line("I1", 1, "1", "a")], INVOICE_LINES)).count() == 4
    reused = ap.reused_check_numbers(checks).collect()
    assert [(r.check_num, r.rows, r.banks, r.bank_codes, r.total_amt) for r in reused] == [("01", 2, 2, ["B0", "B1"], D("3.00"))]


def test_top_payees_ties_go_to_smaller_key(spark):
    checks = spark.createDataFrame([("01", "B0", datetime(2024, 3, 1), D("1.00"), None, None)], CHECKS)
    pay = spark.createDataFrame(
        [("I", "01", k, None, None, None, D("5.00") if k < 20 else D("1.00")) for k in range(30, 0, -1)], INVOICE_PAYMENTS
    )
    rows = ap.top_payees_by_year(checks, pay, k=3).orderBy("rank").collect()
    assert [(r.rank, r.party_key) for r in rows] == [(1, 1), (2, 2), (3, 3)]
