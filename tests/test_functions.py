"""Column rules on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from campusflow.functions import cards, rules, text


def _strings(spark, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("s", StringType())]))


def test_fund_labels_first_prefix_wins(spark):
    codes = ["11000", "13000", "73000", "71000", "81000", "82000", None, "2", " 11", "12abc"]
    got = [r[0] for r in _strings(spark, codes).select(rules.fund_label(F.col("s"))).collect()]
    assert got == [
        "Unrestricted General Fund",
        "13000",
        "Trust Funds",
        "Trust Funds",
        "Agency Funds",
        "82000",
        None,
        "Debt Service Funds",
        " 11",
        "Restricted General Fund",
    ]


def test_fund_prefixes_have_the_label_of_their_codes(spark):
    df = _strings(spark, ["11000", "13000", "73000", "81000", "82000", None, "2", " 11", ""])
    got = df.select(rules.fund_prefix(F.col("s")).alias("p"), rules.fund_label(F.col("s")).alias("label"))
    assert [r.p for r in got.collect()] == ["11", "13000", "7", "81", "82000", None, "2", " 11", ""]
    assert got.where(~rules.fund_label(F.col("p")).eqNullSafe(F.col("label"))).count() == 0


def test_excluded_funds_drop_nulls(spark):
    df = _strings(spark, ["71000", "81000", "73000", None, "11000"])
    kept = [r[0] for r in df.where(~rules.excluded_fund(F.col("s"))).collect()]
    assert kept == ["73000", "11000"]


def test_title_case_words_start_after_any_separator(spark):
    cases = {
        "refund AND/OR o'brien 3RD st-x": "Refund And/Or O'Brien 3rd St-X",
        "café": "Café",
        "": "",
        "  two  spaces\tand\ttabs ": "  Two  Spaces\tAnd\tTabs ",
        "ÉCOLE élève": "École Élève",
        "x-ray/mri": "X-Ray/Mri",
        "xİSTANBUL": "Xİstanbul",
    }
    df = _strings(spark, list(cases) + [None])
    got = [r[0] for r in df.select(text.title_case(F.col("s"))).collect()]
    assert got == list(cases.values()) + [None]


def test_title_case_is_idempotent(spark):
    df = _strings(spark, ["mIxEd CaSe/words o'neil", "ünïcode-text 42nd", "xİstanbul İZMİR", "ΟΔΟΣ straße"])
    once = df.select(text.title_case(F.col("s")).alias("s"))
    twice = once.select(text.title_case(F.col("s")).alias("s"))
    assert once.collect() == twice.collect()


def test_money_mask(spark):
    schema = StructType([StructField("a", DecimalType(17, 2))])
    values = ["1234.50", "0.50", "-12.50", "10000000.00", "0", "-0.50", "9999999.99", "-10000000.00"]
    df = spark.createDataFrame([(Decimal(v),) for v in values] + [(None,)], schema)
    got = [r[0] for r in df.select(text.money_mask(F.col("a"))).collect()]
    assert got == [
        "    1234.50",
        "        .50",
        "     -12.50",
        "###########",
        "        .00",
        "       -.50",
        " 9999999.99",
        "###########",
        None,
    ]


def test_phone_line_keeps_the_space(spark):
    schema = StructType([StructField(n, StringType()) for n in ("a", "n", "e")])
    df = spark.createDataFrame([("805", "5550100", "12"), (None, "5550100", None), (None, None, None)], schema)
    got = [r[0] for r in df.select(text.phone_line(F.col("a"), F.col("n"), F.col("e"))).collect()]
    assert got == ["805 5550100 Ext: 12", " 5550100", " "]


def test_pass_numbers(spark):
    schema = StructType([StructField(n, StringType()) for n in ("card", "long", "issue")])
    df = spark.createDataFrame(
        [("1234", "600100001234", "00"), ("1234", "600100001234", "01"), ("1234", "123", "02"), ("123456789", None, None)],
        schema,
    )
    got = df.select(
        cards.pass_number(F.col("card"), F.col("issue")),
        cards.legacy_pass_number(F.col("long"), F.col("issue")),
        cards.holder_id(F.col("long")),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("7210000123401", "7210000123401", "K00001234"),
        ("7210000123401", "7210000123401", "K00001234"),
        ("7210000123402", "72102", "K"),
        ("72112345678", "721", "K"),
    ]


def test_card_key_of_party(spark):
    got = [r[0] for r in _strings(spark, ["K00001234", "K0000123456", "K1", None]).select(cards.card_key_of_party(F.col("s"))).collect()]
    assert got == ["00001234", "000012345", "1", None]


def test_line_amounts_are_exact(spark):
    from campusflow.sources.schemas import INVOICE_LINES, INVOICE_PAYMENTS

    pay = spark.createDataFrame(
        [
            ("I1", "C1", None, None, None, "N", Decimal("1.00")),
            ("I2", "C1", None, None, "Y", "N", Decimal("1.00")),
            ("I3", "C1", None, None, None, None, Decimal("1.00")),
            ("I4", "C1", None, None, "Y", "Y", Decimal("1.00")),
        ],
        INVOICE_PAYMENTS,
    )
    z = None
    lines = spark.createDataFrame(
        [
            ("I1", 1, "11000", "x", Decimal("100.05"), Decimal("50"), Decimal("0"), Decimal("0"), z, z, z),
            ("I2", 1, "11000", "x", Decimal("100.05"), Decimal("50"), Decimal("0"), Decimal("0"), z, z, z),
            ("I3", 1, "11000", "x", z, z, Decimal("3"), Decimal("1.115"), Decimal("0.30"), z, Decimal("0.10")),
            ("I4", 1, "11000", "x", z, z, Decimal("2"), Decimal("0.005"), z, Decimal("1.00"), z),
        ],
        INVOICE_LINES,
    )
    from campusflow.operators.payables import invoice_line_amounts

    got = {r.invoice_code: r.line_amt for r in invoice_line_amounts(pay, lines).collect()}
    assert got == {"I1": Decimal("50.03"), "I2": Decimal("-50.03"), "I3": Decimal("3.55"), "I4": Decimal("-1.01")}


def test_title_case_keeps_letters_with_a_longer_upper_case(spark):
    df = spark.createDataFrame([("ßa ﬁle b",)], "t string")
    once = df.select(text.title_case(F.col("t")).alias("t"))
    assert once.first().t == once.select(text.title_case(F.col("t")).alias("t")).first().t == "ßa ﬁle B"
