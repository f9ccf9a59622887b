"""Small helpers shared by the operators."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(27,2)"


def ts(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of any session time zone.

    Typed literals are constant-folded, so comparisons with them reach the
    Parquet scan as pushed filters.
    """
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def money_sum(column: str | Column) -> Column:
    return F.sum(column).cast(MONEY_SUM)


def distinct_joined(values: Column, sep: str = "; ") -> Column:
    """Distinct values of a group in ascending order, joined by ``sep``.

    Used for payment methods, of which a group has at most two, so the set
    kept per group stays tiny.
    """
    return F.array_join(F.array_sort(F.collect_set(values)), sep)


def null_string() -> Column:
    return F.lit(None).cast("string")


def hour_of(local: Column) -> Column:
    """Start of the hour of a ``timestamp_ntz``, computed from its fields.

    ``date_trunc`` would first turn the value into a session-zone timestamp,
    which shifts hours in zones with DST or half-hour offsets.
    """
    return F.make_timestamp_ntz(F.year(local), F.month(local), F.dayofmonth(local), F.hour(local), F.lit(0), F.lit(0))
