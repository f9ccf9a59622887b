"""ID-card keys and transit pass numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transit pass numbers start with the agency prefix.
PASS_PREFIX = "721"
# Person IDs are 'K' followed by eight digits.
PERSON_ID_PREFIX = "K"
CARD_DIGITS = 8


def padded_card(card_number: Column) -> Column:
    """Card number left-padded with '0' to 8 characters, cut to 8 if longer."""
    return F.lpad(card_number, CARD_DIGITS, "0")


def issue_part(issue_number: Column) -> Column:
    """Issue '00' is exported as '01'; NULL adds nothing."""
    return F.when(issue_number == "00", F.lit("01")).otherwise(issue_number)


def long_tail(card_long: Column) -> Column:
    """Last 8 characters of the long card number; NULL if shorter or missing."""
    return F.when(F.length(card_long) >= CARD_DIGITS, F.substring(card_long, -CARD_DIGITS, CARD_DIGITS))


def pass_number(card_number: Column, issue_number: Column, prefix: str = PASS_PREFIX) -> Column:
    return F.concat_ws("", F.lit(prefix), padded_card(card_number), issue_part(issue_number))


def legacy_pass_number(card_long: Column, issue_number: Column, prefix: str = PASS_PREFIX) -> Column:
    return F.concat_ws("", F.lit(prefix), long_tail(card_long), issue_part(issue_number))


def holder_id(card_long: Column) -> Column:
    """Public person ID rebuilt from the long card number ('K' alone if unusable)."""
    return F.concat_ws("", F.lit(PERSON_ID_PREFIX), long_tail(card_long))


def card_key_of_party(party_id: Column) -> Column:
    """Characters 2 to 10 of a public ID: the digits a card number is matched on."""
    return F.substring(party_id, 2, 9)
