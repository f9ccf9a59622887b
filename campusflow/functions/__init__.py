"""Column expressions for the back-office business rules."""

from campusflow.functions.cards import (
    card_key_of_party,
    holder_id,
    issue_part,
    legacy_pass_number,
    long_tail,
    padded_card,
    pass_number,
)
from campusflow.functions.rules import (
    FUND_GROUPS,
    excluded_fund,
    fund_label,
    line_amount,
    normalized_country,
    payment_method,
)
from campusflow.functions.text import money_mask, phone_line, title_case

__all__ = [
    "FUND_GROUPS",
    "card_key_of_party",
    "excluded_fund",
    "fund_label",
    "holder_id",
    "issue_part",
    "legacy_pass_number",
    "line_amount",
    "long_tail",
    "money_mask",
    "normalized_country",
    "padded_card",
    "pass_number",
    "payment_method",
    "phone_line",
    "title_case",
]
