"""Declared schemas of the back-office tables.

Every table is read with its schema, never inferred: codes such as card
numbers, funds and terms keep their leading zeros as text, money is exact
``decimal(17,2)`` and clock values are timestamps without time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(17, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

CODE_VALUES = _struct(("code_type", S), ("code", S), ("description", S))

CONTRACT = _struct(("sponsor_key", L), ("contract_num", L))

TERMS = _struct(
    ("term_code", S),
    ("description", S),
    ("start_date", TS),
    ("end_date", TS),
    ("reg_allowed", S),
    ("pass_start", TS),
    ("pass_end", TS),
    ("contracts", ArrayType(CONTRACT)),
)

EMAIL = _struct(("email_type", S), ("email", S))

ADDRESS = _struct(
    ("address_id", L),
    ("type_rank", I),
    ("status", S),
    ("valid_from", TS),
    ("valid_to", TS),
    ("line1", S),
    ("line2", S),
    ("city", S),
    ("postal_code", S),
    ("state_code", S),
    ("country", S),
)

VENDOR_PROFILE = _struct(
    ("line1", S),
    ("line2", S),
    ("city", S),
    ("postal_code", S),
    ("state_name", S),
    ("country", S),
    ("terms_code", S),
    ("contact", S),
    ("phone_area", S),
    ("phone_number", S),
    ("phone_ext", S),
)

PARTIES = _struct(
    ("party_key", L),
    ("party_id", S),
    ("entity_ind", S),
    ("short_name", S),
    ("full_name", S),
    ("tax_id", S),
    ("school_code", S),
    ("emails", ArrayType(EMAIL)),
    ("addresses", ArrayType(ADDRESS)),
    ("vendor_profiles", ArrayType(VENDOR_PROFILE)),
)

CHECKS = _struct(
    ("check_num", S),
    ("bank_code", S),
    ("check_date", TS),
    ("check_amt", MONEY),
    ("cancel_ind", S),
    ("cancel_date", TS),
)

INVOICE_PAYMENTS = _struct(
    ("invoice_code", S),
    ("check_num", S),
    ("party_key", L),
    ("one_time_name", S),
    ("credit_memo_ind", S),
    ("single_acctg_ind", S),
    ("net_amt", MONEY),
)

INVOICE_LINES = _struct(
    ("invoice_code", S),
    ("seq_num", I),
    ("fund_code", S),
    ("description", S),
    ("approved_amt", MONEY),
    ("approved_pct", DecimalType(7, 4)),
    ("quantity", DecimalType(12, 2)),
    ("unit_price", DecimalType(17, 4)),
    ("tax_amt", MONEY),
    ("extra_amt", MONEY),
    ("discount_amt", MONEY),
)

LEARNERS = _struct(
    ("party_key", L),
    ("term_code", S),
    ("student_type", S),
    ("attributes", ArrayType(S)),
)

ASSIGNMENTS = _struct(
    ("party_key", L),
    ("sponsor_key", L),
    ("contract_num", L),
    ("term_code", S),
    ("priority", I),
    ("del_ind", S),
    ("auth_ind", S),
    ("roll_ind", S),
    ("origin", S),
    ("activity_ts", TS),
)

#: The assignments as they stood after each reconciliation run.
ASSIGNMENT_SNAPSHOTS = _struct(
    ("party_key", L),
    ("sponsor_key", L),
    ("contract_num", L),
    ("term_code", S),
    ("priority", I),
    ("del_ind", S),
    ("snapshot_ts", TS),
)

REGISTRATION_EVENTS = _struct(
    ("event_id", L),
    ("event_ts", TS),
    ("ingest_ts", TS),
    ("party_key", L),
    ("term_code", S),
    ("kind", S),
    ("crn", S),
)

LEDGER = _struct(
    ("party_key", L),
    ("tran_number", I),
    ("term_code", S),
    ("detail_code", S),
    ("amount", MONEY),
    ("entry_ts", TS),
    ("description", S),
)

CARDS = _struct(
    ("card_number", S),
    ("card_long", S),
    ("issue_number", S),
    ("issued_ts", TS),
)

#: One row per line of each transit pass export.
PASS_HISTORY = _struct(("run_id", S), ("run_ts", TS), ("cardnumber", S))

LMS_NODES = _struct(
    ("node_id", L),
    ("node_type", S),
    ("parent_id", L),
    ("name", S),
    ("workflow_state", S),
)

SCHEMAS: dict[str, StructType] = {
    "code_values": CODE_VALUES,
    "terms": TERMS,
    "parties": PARTIES,
    "checks": CHECKS,
    "invoice_payments": INVOICE_PAYMENTS,
    "invoice_lines": INVOICE_LINES,
    "learners": LEARNERS,
    "assignments": ASSIGNMENTS,
    "assignment_snapshots": ASSIGNMENT_SNAPSHOTS,
    "registration_events": REGISTRATION_EVENTS,
    "ledger": LEDGER,
    "cards": CARDS,
    "pass_history": PASS_HISTORY,
    "lms_nodes": LMS_NODES,
}
