"""Vendor reports on small hand-built tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from campusflow.operators import vendors as vd
from campusflow.sources.schemas import CHECKS, CODE_VALUES, INVOICE_PAYMENTS, PARTIES

D = Decimal
AS_OF = datetime(2025, 1, 1)


def _party(key, party_id, short_name, emails=None, addresses=None, profiles=None, tax_id=None):
    return (key, party_id, "C", short_name, short_name, tax_id, None, emails, addresses, profiles)


def _address(address_id, rank, status, valid_from, valid_to, line1, country="01"):
    return (address_id, rank, status, valid_from, valid_to, line1, None, "city", "93105", "CA", country)


def _profile(line1, country, terms=None, phone=("805", "5550100", None)):
    return (line1, None, "santa barbara", "93105", "California", country, terms, "Pat", *phone)


def test_preferred_email_priority_and_exact_types(spark):
    # Made-up addresses for the test.
    parties = spark.createDataFrame(
        [
            _party(1, "V1", "A", [("PERS", "p@x.org"), ("WORK", "w2@x.org"), ("WORK", "w1@x.org")]),
            _party(2, "V2", "B", [("work", "lower@x.org"), ("OTHR", "o@x.org"), ("INST", None)]),
            _party(3, "V3", "C", [("VNDP", " Padded@X.org "), ("PERS", "p@x.org")]),
            _party(4, "V4", "D", []),
            _party(5, "V5", "E", None),
        ],
        PARTIES,
    )
    got = {r.party_key: (r.email_type, r.email) for r in vd.preferred_emails(parties).collect()}
    assert got == {1: ("WORK", "w1@x.org"), 3: ("VNDP", " Padded@X.org ")}


def test_address_as_of_rank_then_highest_id(spark):
    day = datetime(2024, 6, 1)
    parties = spark.createDataFrame(
        [
            _party(
                1,
                "V1",
                "A",
                addresses=[
                    _address(10, 2, "A", day, None, "rank two"),
                    _address(11, 1, "A", day, None, "rank one low id"),
                    _address(12, 1, "A", day, AS_OF, "rank one high id"),
                    _address(13, 0, "I", day, None, "inactive"),
                    _address(14, 0, "A", datetime(2025, 2, 1), None, "future"),
                    _address(15, 0, "A", day, datetime(2024, 12, 31), "expired"),
                ],
            ),
            _party(2, "V2", "B", addresses=[_address(20, None, "A", day, None, "no rank"), _address(21, 5, "A", None, None, "no start")]),
            _party(3, "V3", "C", addresses=[_address(30, 1, "I", day, None, "inactive only")]),
        ],
        PARTIES,
    )
    got = {r.party_key: (r.address_id, r.line1) for r in vd.addresses_as_of(parties, AS_OF).collect()}
    assert got == {1: (12, "rank one high id"), 2: (20, "no rank")}


def _spend_tables(spark):
    checks = spark.createDataFrame(
        [
            ("!1", "B0", datetime(2023, 3, 1), D("100.00"), None, None),
            ("0!2", "B0", datetime(2023, 4, 1), D("50.00"), None, None),
            ("03", "B0", datetime(2023, 5, 1), D("10.00"), None, None),
            ("04", "B0", datetime(2023, 5, 2), D("7.00"), None, None),
            ("05", "B0", datetime(2023, 5, 3), D("3.00"), None, None),
            ("06", "B0", datetime(2023, 5, 4), D("9.00"), "N", None),
            ("07", "B0", datetime(2024, 1, 1), D("8.00"), None, None),
        ],
        CHECKS,
    )
    payments = spark.createDataFrame(
        [
            ("I1", "!1", 1, None, None, None, D("60.00")),
            ("I2", "!1", 1, None, None, None, D("40.00")),
            ("I3", "0!2", 1, None, None, None, D("50.00")),
            ("I4", "03", 2, None, None, None, D("10.00")),
            ("I5", "04", None, "ACME-WEST CO", None, None, D("7.00")),
            ("I6", "05", None, "acme-west co", None, None, D("3.00")),
            ("I7", "06", 1, None, None, None, D("9.00")),
            ("I8", "07", 1, None, None, None, D("8.00")),
        ],
        INVOICE_PAYMENTS,
    )
    parties = spark.createDataFrame(
        [
            _party(1, "V00000001", "Vendor One", profiles=[_profile("1 main st", "01", "N10")], tax_id="T1"),
            _party(
                2,
                "V00000002",
                "Vendor Two",
                profiles=[_profile("2 oak st", None), _profile("9 elm st", "CA", phone=(None, None, None))],
            ),
        ],
        PARTIES,
    )
    codes = spark.createDataFrame(
        [("DISC", "N10", "Net 10 days"), ("STAT", "CA", "California"), ("STAT", "CA2", "california")], CODE_VALUES
    )
    return checks, payments, parties, codes


def test_vendor_spend_groups_profiles_and_one_time_names(spark):
    checks, payments, parties, codes = _spend_tables(spark)
    rows = vd.vendor_spend(checks, payments, parties, codes, datetime(2023, 1, 1), datetime(2023, 12, 31)).collect()
    got = [(r.vendor_id, r.merchant_name, r.address, r.country, r.total_spend, r.number_of_checks, r.payment_type) for r in rows]
    assert got[0] == (None, "Acme-West Co", None, "US", "      10.00", 2, "Check")
    assert sorted(got[1:3]) == [
        ("V00000002", "Vendor Two", "2 Oak St", "US", "      10.00", 1, "Check"),
        ("V00000002", "Vendor Two", "9 Elm St", "CA", "      10.00", 1, "Check"),
    ]
    assert got[3] == ("V00000001", "Vendor One", "1 Main St", "US", "     250.00", 3, "ACH; Check")
    assert len(got) == 4
    one = next(r for r in rows if r.vendor_id == "V00000001")
    assert (one.payment_terms, one.stvstastate_code, one.phone, one.tax_id) == ("Net 10 days", "CA", "805 5550100", "T1")
    two = [r for r in rows if r.vendor_id == "V00000002"]
    assert {r.payment_terms for r in two} == {"Net 30 days"} and {r.phone for r in two} == {"805 5550100", " "}
    assert {r.payment_currency for r in rows} == {"USD"} and {r.remi_id for r in rows} == {None}


def test_vendor_spend_count_once(spark):
    checks, payments, parties, codes = _spend_tables(spark)
    rows = vd.vendor_spend(checks, payments, parties, codes, datetime(2023, 1, 1), datetime(2023, 12, 31), count_once=True)
    one = next(r for r in rows.collect() if r.vendor_id == "V00000001")
    assert (one.total_spend, one.number_of_checks, one.payment_type) == ("     150.00", 2, "ACH; Check")


def test_legacy_keeps_missing_country_and_numeric_totals(spark):
    checks, payments, parties, _ = _spend_tables(spark)
    rows = vd.vendor_spend_legacy(checks, payments, parties, datetime(2023, 1, 1), datetime(2024, 12, 31), AS_OF).collect()
    one = next(r for r in rows if r.vendor_id == "V00000001")
    assert one.total_spend == D("258.00") and one.number_of_checks == 4
    assert one.payment_terms == "Net N10" and one.country is None and one.address is None
