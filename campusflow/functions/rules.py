"""Business code rules: fund groups, payment methods, countries, terms."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fund groups by fund-code prefix, tested in this order; the first match wins.
FUND_GROUPS: tuple[tuple[str, str], ...] = (
    ("11", "Unrestricted General Fund"),
    ("12", "Restricted General Fund"),
    ("2", "Debt Service Funds"),
    ("3", "Special Revenue Funds"),
    ("4", "Capital Projects Funds"),
    ("5", "Enterprise Funds"),
    ("6", "Internal Service Fund"),
    ("7", "Trust Funds"),
    ("81", "Agency Funds"),
)

# Fund-code prefixes the check register leaves out.
EXCLUDED_FUND_PREFIXES: tuple[str, ...] = ("71", "72", "74", "75", "77", "79", "81")

# Title-cased description prefix of student refund lines, the payee shown
# instead of a refunded student's name, and the other masked description.
REFUND_PREFIX = "Refund And/Or Financial Aid"
REFUND_PAYEE = "Student Refund And/Or Financial Aid"
PARENT_PLUS_REFUND = "Parent Plus Refund"

# Full-name lookups that found no person start with this text.
NAME_NOT_FOUND = "NAME NOT FOUND"

# Invoice codes of student refunds start with this letter.
STUDENT_REFUND_INVOICE_PREFIX = "S"

# Check numbers of ACH payments start with '!'.
ACH_PREFIX = "!"

DEFAULT_PAYMENT_TERMS = "Net 30 days"
US_COUNTRY_CODE = "01"


def fund_prefix(fund_code: Column, groups: Sequence[tuple[str, str]] = FUND_GROUPS) -> Column:
    """First matching prefix; otherwise the code itself (NULL stays NULL).

    It has the label of the code, so it can stand for the code in groupings.
    """
    return fund_label(fund_code, [(prefix, prefix) for prefix, _ in groups])


def fund_label(fund_code: Column, groups: Sequence[tuple[str, str]] = FUND_GROUPS) -> Column:
    """Label of the first matching prefix; otherwise the code itself (NULL stays NULL)."""
    expr = None
    for prefix, label in groups:
        cond = fund_code.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(fund_code) if expr is not None else fund_code


def excluded_fund(fund_code: Column, prefixes: Sequence[str] = EXCLUDED_FUND_PREFIXES) -> Column:
    """True for codes with an excluded prefix; NULL codes give NULL (so a filter drops them)."""
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | fund_code.startswith(prefix)
    return cond


def payment_method(check_num: Column) -> Column:
    return F.when(check_num.startswith(ACH_PREFIX), F.lit("ACH")).otherwise(F.lit("Check"))


def normalized_country(country: Column, legacy: bool = False) -> Column:
    """'01' becomes 'US'; NULL becomes 'US' too unless ``legacy``."""
    if legacy:
        return F.when(country == US_COUNTRY_CODE, F.lit("US")).otherwise(country)
    return F.when(country.isNull() | (country == US_COUNTRY_CODE), F.lit("US")).otherwise(country)


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(Decimal("0")))


def split_amount(approved_amt: Column, approved_pct: Column) -> Column:
    """A line's share of the approved amount, to cents."""
    return F.round(_or_zero(approved_amt) * _or_zero(approved_pct) * F.lit(Decimal("0.01")), 2)


def commodity_amount(
    quantity: Column, unit_price: Column, tax_amt: Column, extra_amt: Column, discount_amt: Column
) -> Column:
    """Quantity x price, to cents, plus tax and extra charges less discount."""
    price = F.round(_or_zero(quantity) * _or_zero(unit_price), 2)
    return price + _or_zero(tax_amt) + _or_zero(extra_amt) - _or_zero(discount_amt)


def signed_amount(single_acctg_ind: Column, credit_memo_ind: Column, split: Column, commodity: Column) -> Column:
    """The paid amount by the invoice's accounting mode; credit memos are negated."""
    base = F.when(single_acctg_ind == "N", split).otherwise(commodity).cast("decimal(27,2)")
    return F.when(credit_memo_ind == "Y", -base).otherwise(base).cast("decimal(27,2)")


def line_amount(
    single_acctg_ind: Column,
    credit_memo_ind: Column,
    approved_amt: Column,
    approved_pct: Column,
    quantity: Column,
    unit_price: Column,
    tax_amt: Column,
    extra_amt: Column,
    discount_amt: Column,
) -> Column:
    """Signed paid amount of an invoice line, in exact decimal arithmetic.

    A percentage-split invoice (flag 'N') pays its share of the approved
    amount; any other flag, NULL included, pays quantity x price plus tax and
    extra charges less discount.  Missing operands count as zero and
    rounding is to cents, halves away from zero.  Credit memos are negated.
    """
    return signed_amount(
        single_acctg_ind,
        credit_memo_ind,
        split_amount(approved_amt, approved_pct),
        commodity_amount(quantity, unit_price, tax_amt, extra_amt, discount_amt),
    )
