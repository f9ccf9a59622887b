"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = (
    "code_values",
    "terms",
    "parties",
    "checks",
    "invoice_payments",
    "invoice_lines",
    "learners",
    "assignments",
    "assignment_snapshots",
    "registration_events",
    "ledger",
    "cards",
    "pass_history",
    "lms_nodes",
)


def data_dir(name: str) -> str:
    """Folder of one data set under TEST_DATA_DIR (``sf0.01``, ``odd``, ...)."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    from campusflow.session import build_session

    session = build_session("local[4]", "campusflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="campusflow-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir(spark):
    from campusflow.session import run_dir

    return run_dir(spark, "tests")


def duck(location: str):
    import duckdb

    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(location, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(Decimal("0.0001"))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return value
    if hasattr(value, "asDict"):
        return norm(value.asDict())
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing {sum((expected - actual).values())}: {missing}\nextra {sum((actual - expected).values())}: {extra}"
