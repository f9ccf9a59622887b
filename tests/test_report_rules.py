"""Rules of the smaller reports, one hand-built case for each, with its dirty rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from campusflow.operators import payables as ap
from campusflow.operators import roster as rs
from campusflow.operators import transit as tr
from campusflow.operators import vendors as vd
from campusflow.sources.schemas import (
    ASSIGNMENTS,
    CARDS,
    CHECKS,
    CODE_VALUES,
    INVOICE_LINES,
    INVOICE_PAYMENTS,
    LEARNERS,
    LEDGER,
    PARTIES,
    TERMS,
)

D = Decimal
UNRESTRICTED, RESTRICTED = "Unrestricted General Fund", "Restricted General Fund"
MARCH = datetime(2024, 3, 1)
LATE_MARCH = datetime(2024, 3, 31, 23)


def _party(key, party_id, name, school=None, profiles=None):
    return (key, party_id, "C", name, name, None, school, None, None, profiles)


def _got(df, *columns):
    return {tuple(r) for r in df.select(*(columns or df.columns)).collect()}


@pytest.fixture(scope="module")
def checks(spark):
    rows = [
        ("!01", "B0", MARCH, D("10.00"), None, None),
        ("02", "B0", LATE_MARCH, D("5.00"), None, None),
        ("03", "B0", datetime(2024, 3, 5), D("7.00"), "N", None),  # 'N' is void too
        ("04", "B1", datetime(2023, 12, 31, 22), D("9.00"), "Y", datetime(2024, 1, 2, 1)),
    ]
    return spark.createDataFrame(rows, CHECKS)


@pytest.fixture(scope="module")
def payments(spark):
    repeated = ("I1", "!01", 7, None, None, None, D("10.00"))
    rows = [
        repeated,
        repeated,
        ("I2", "02", None, " acme co ", "Y", None, D("-5.00")),
        ("I3", "02", None, "ACME CO", None, "N", D("5.00")),
        ("I4", "02", 7, None, None, None, D("1.00")),
        ("I4", "03", 7, None, None, None, D("7.00")),
        ("I8", "02", 9, None, None, None, D("3.00")),
        ("I1", "98", 8, "Eight", None, None, D("2.00")),
        ("I9", "99", None, "Ghost", None, None, D("1.00")),
    ]
    return spark.createDataFrame(rows, INVOICE_PAYMENTS)


@pytest.fixture(scope="module")
def lines(spark):
    def priced(code, seq, fund, text, price):
        return (code, seq, fund, text, None, None, D("1"), D(price), None, None, None)

    rows = [
        priced("I1", 1, "11000", "books", "4"),
        priced("I1", 2, None, "fees", "6"),
        priced("I2", 1, "11500", "parent PLUS refund", "5"),
        ("I3", 1, "12000", "share", D("9.99"), D("50"), D("1"), D("77"), None, None, None),
        priced("I4", 1, "11000", "paper", "7"),
    ]
    return spark.createDataFrame(rows, INVOICE_LINES)


def test_monthly_fund_spend(checks, payments, lines):
    got = _got(ap.monthly_fund_spend(checks, payments, lines))
    assert got == {
        ("2024-03", UNRESTRICTED, D("10.00"), 4),  # books twice, the credit memo and paper
        ("2024-03", None, D("12.00"), 2),
        ("2024-03", RESTRICTED, D("5.00"), 1),
    }


def test_payee_fund_spend_folds_one_time_names(checks, payments, lines):
    assert _got(ap.payee_fund_spend(checks, payments, lines)) == {
        (2024, UNRESTRICTED, 7, None, D("15.00")),
        (2024, None, 7, None, D("12.00")),
        (2024, UNRESTRICTED, None, "ACME CO", D("-5.00")),
        (2024, RESTRICTED, None, "ACME CO", D("5.00")),
    }


def test_payee_fund_spend_of_missing_and_unlabelled_codes(spark, checks):
    def line(invoice, seq, fund, price):
        return (invoice, seq, fund, None, None, None, D(1), D(price), None, None, None)

    payments = [("I1", "02", None, None, None, None, D(1)), (None, "02", 7, None, None, None, D(1)), ("I1", None, 7, None, None, None, D(1))]
    codes = ["70000", "71000", "Trust Funds", "90000", "9", "", None]
    lines = [*[line("I1", i, code, str(10**i)) for i, code in enumerate(codes)], line("I1", 0, "70000", "1"), line(None, 1, "70000", "5")]
    got = ap.payee_fund_spend(checks, spark.createDataFrame(payments, INVOICE_PAYMENTS), spark.createDataFrame(lines, INVOICE_LINES))
    assert sorted(got.collect(), key=lambda r: r.amount) == [
        (2024, "Trust Funds", None, None, D(112)),  # one of them loaded twice, and a code that reads like the label
        (2024, "90000", None, None, D(1000)),
        (2024, "9", None, None, D(10000)),
        (2024, "", None, None, D(100000)),
        (2024, None, None, None, D(1000000)),
    ]


def test_payee_fund_spend_joins_years_not_dates(checks, payments, lines):
    plan = ap.payee_fund_spend(checks, payments, lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "check_date" not in plan[: plan.index("Join")]


def test_payee_display_names(spark, payments, lines):
    parties = spark.createDataFrame([_party(7, "V7", "Vendor Seven"), _party(8, "V8", "NAME NOT FOUND 8")], PARTIES)
    rows = ap.payee_display_names(payments, lines, parties).collect()
    assert sorted((r.invoice_code, r.seq_num, r.vendor_name) for r in rows) == [
        ("I1", 1, "Eight"),
        ("I1", 1, "Vendor Seven"),
        ("I1", 2, "Eight"),
        ("I1", 2, "Vendor Seven"),
        ("I2", 1, "Student Refund And/Or Financial Aid"),
        ("I3", 1, "ACME CO"),
        ("I4", 1, "Vendor Seven"),
    ]


def test_payee_display_names_of_repeated_and_incomplete_rows(spark):
    def line(invoice, seq, text):
        return (invoice, seq, None, text, None, None, D(1), D(1), None, None, None)

    parties = spark.createDataFrame([_party(1, "V1", None), _party(2, "V2", "Two")], PARTIES)
    payees = [("I1", 1, "x"), ("I1", 2, None), ("I1", 2, None), ("I1", 3, "Three"), ("I1", None, "Once"), ("I1", None, None), (None, 2, None)]
    payments = spark.createDataFrame([(i, "01", p, n, None, None, D(1)) for i, p, n in payees], INVOICE_PAYMENTS)
    refund = "REFUND and/or financial aid 7"
    lines = [line("I1", 1, None), line("I1", 2, refund), line("I1", 2, refund), line("I1", None, "parent plus refunds"), line(None, 1, "x")]
    rows = ap.payee_display_names(payments, spark.createDataFrame(lines, INVOICE_LINES), parties).collect()
    shown = [(1, "x", None), (2, None, "Two"), (3, "Three", "Three"), (None, "Once", "Once"), (None, None, None)]
    assert len(rows) == 15
    assert {tuple(r) for r in rows} == {("I1", seq, p, n, name) for seq in (1, None) for p, n, name in shown} | {
        ("I1", 2, p, n, "Student Refund And/Or Financial Aid") for p, n, _ in shown
    }


def test_payee_display_names_join_lines_last_and_without_their_text(spark, payments, lines):
    parties = spark.createDataFrame([_party(7, "V7", "Vendor Seven")], PARTIES)
    plan = ap.payee_display_names(payments, lines, parties)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert "invoice_code" in next(line for line in plan if "Join" in line)
    assert not [line for line in plan if "Aggregate" in line and "description" in line]


def test_unmatched_invoice_payments(checks, payments, lines):
    assert _got(ap.unmatched_invoice_payments(payments, checks, lines), "invoice_code", "check_num", "problem") == {
        ("I8", "02", "no lines"),
        ("I1", "98", "no check"),
        ("I9", "99", "neither"),
    }


def test_payment_method_totals(checks):
    assert _got(ap.payment_method_totals(checks)) == {
        (2024, "ACH", "B0", 1, D("10.00")),
        (2024, "Check", "B0", 1, D("5.00")),
    }


def test_void_checks_count_dates_not_hours(checks, payments):
    assert _got(ap.void_checks(checks, payments), "check_num", "cancel_ind", "invoices", "days_to_void") == {
        ("03", "N", 1, None),
        ("04", "Y", 0, 2),
    }


def test_register_bank_gap(spark, checks, payments, lines):
    banks = spark.createDataFrame([("BANK", "B0", "Main"), ("BANK", "B1", "Other")], CODE_VALUES)
    parties = spark.createDataFrame([_party(7, "V7", "Vendor Seven")], PARTIES)
    rows = ap.register_rows(checks, payments, lines, banks, parties, datetime(2024, 1, 1), datetime(2024, 12, 31))
    assert _got(ap.register_bank_gap(rows)) == {("Main", D("15.00"), D("22.00"), D("7.00"), 6, D("-7.00"))}


def test_check_invoice_mismatch(checks, payments):
    assert _got(ap.check_invoice_mismatch(checks, payments), "check_num", "invoices", "invoice_total", "gap") == {
        ("!01", 2, D("20.00"), D("-10.00")),
        ("02", 4, D("4.00"), D("1.00")),
        ("04", 0, D("0.00"), D("9.00")),
    }


def test_one_time_payee_variants(payments):
    assert _got(ap.one_time_payee_variants(payments)) == {
        ("ACMECO", " acme co ", 1, D("-5.00"), 2),
        ("ACMECO", "ACME CO", 1, D("5.00"), 2),
    }


def test_vendor_payment_methods(checks, payments):
    assert _got(vd.vendor_payment_methods(checks, payments)) == {
        (7, None, "ACH; Check", 3),
        (9, None, "Check", 1),
        (None, " acme co ", "Check", 1),
        (None, "ACME CO", "Check", 1),
    }


def test_vendor_contact_sheet(spark):
    def profile(state, country, terms):
        return ("1 o'neil st", None, "north BAY", "01234", state, country, terms, "Pat", None, None, None)

    codes = [("STAT", "CA", "California"), ("STAT", "XX", "CALIFORNIA"), ("DISC", "15", "Net 15"), ("BANK", "15", "Bank")]
    parties = [
        _party(1, "V1", "Acme", profiles=[profile("California", "01", "15"), profile("california", None, "99")]),
        _party(2, "V2", "No Profile"),
    ]
    sheet = vd.vendor_contact_sheet(spark.createDataFrame(parties, PARTIES), spark.createDataFrame(codes, CODE_VALUES))
    columns = ("party_key", "merchant_name", "line1", "city", "state_code", "country", "payment_terms", "email")
    assert _got(sheet, *columns) == {
        (1, "Acme", "1 O'Neil St", "North Bay", "CA", "US", "Net 15", None),
        (1, "Acme", "1 O'Neil St", "North Bay", None, "US", "Net 30 days", None),
    }


@pytest.fixture(scope="module")
def ledger(spark):
    def entry(party, code, amount, text="x", term="202430"):
        return (party, 1, term, code, D(amount), datetime(2025, 1, 1, 1), text)

    rows = [
        entry(1, "TBUS", "30"),
        entry(1, "TBUS", "-30"),
        entry(2, "TBUS", "30"),
        entry(2, "TBUS", "30"),
        entry(3, "TBUS", "-5"),
        entry(4, "tbus", "9"),
        entry(5, "PARK", "1", None, "202510"),
        entry(5, "PARK", "1", None, "202510"),
        entry(5, "PARK", "1", "", "202510"),
    ]
    return spark.createDataFrame(rows, LEDGER)


def test_fee_payers_by_term(ledger):
    assert _got(tr.fee_payers_by_term(ledger)) == {("202430", 1, 1, 1, D("55.00"))}


def test_ledger_duplicates_take_nulls_as_equal(ledger):
    assert _got(tr.ledger_duplicate_rows(ledger), "party_key", "description", "copies") == {(2, "x", 2), (5, None, 2)}


def test_ledger_late_posts(spark, ledger):
    terms = [
        ("202430", "Fall", None, datetime(2024, 12, 30, 23), None, None, None, None),
        ("202510", "Spring", None, datetime(2025, 1, 1), None, None, None, None),
    ]
    late = tr.ledger_late_posts(ledger, spark.createDataFrame(terms, TERMS))
    assert {(r.term_code, r.days_late) for r in late.collect()} == {("202430", 2)} and late.count() == 6


def test_card_holders_and_unmatched_cards(spark):
    rows = [
        ("1234", "600100001234", "00", MARCH),
        ("999", "123", "01", MARCH),
        ("0001234", None, "02", MARCH),
        (None, None, "03", MARCH),
    ]
    cards = spark.createDataFrame(rows, CARDS)
    parties = spark.createDataFrame([_party(2, "K00001234", "Student")], PARTIES)
    assert _got(tr.card_holder_ids(cards, parties), "issue_number", "holder_id", "party_key") == {
        ("00", "K00001234", 2),
        ("01", "K", None),
        ("02", "K", None),
        ("03", "K", None),
    }
    assert _got(tr.unmatched_cards(cards, parties), "issue_number") == {("01",), ("03",)}


def test_roster_candidates_and_their_assignments(spark):
    term = "202510"
    terms = spark.createDataFrame([(term, "Spring", None, None, "Y", None, None, [(1002, 20001)])], TERMS)
    parties = [_party(1, "K1", "a", "700101"), _party(2, "K2", "b", "999999"), _party(3, "K3", "c")]
    parties = spark.createDataFrame(parties, PARTIES)
    learners = [(k, term, "Y", None) for k in (1, 2, 3, 4)] + [(5, term, "y", None), (1, "202430", "Y", None)]
    learners = spark.createDataFrame(learners, LEARNERS)

    def held(party, contract, del_ind, priority=1):
        return (party, 1002, contract, term, priority, del_ind, "Y", "N", "Manual", MARCH)

    rows = [held(1, 20001, "D"), held(2, 30000, None), held(2, 30001, None), held(3, 20001, None), held(3, 20001, "D")]
    assignments = spark.createDataFrame(rows, ASSIGNMENTS)
    assert _got(rs.roster_candidates(terms, learners, parties), "party_key", "school_code", "listed") == {
        (1, "700101", True),
        (2, "999999", False),
        (3, None, None),
        (4, None, None),
    }
    unassigned = rs.unassigned_candidates(rs.roster_candidates(terms, learners, parties), assignments)
    assert _got(unassigned, "party_key") == {(2,), (4,)}
    no_school = rs.null_school_candidates(rs.roster_candidates(terms, learners, parties), assignments)
    assert _got(no_school) == {(3, term, True), (4, term, False)}
    assert _got(rs.assignment_priority_conflicts(assignments)) == {(2, term, 1, 2, 2)}
