"""Load check: reference columns whose values point to nothing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most broken values that are sent to every task.
SENT_VALUES = 500_000


@dataclass(frozen=True)
class Reference:
    """``table.column`` must hold a value of ``target``'s column, among the rows that ``only`` keeps."""

    table: str
    column: str
    target: str
    target_column: str
    only: str = "true"

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


REFERENCES = (
    Reference("checks", "bank_code", "code_values", "code", "code_type = 'BANK'"),
    Reference("invoice_payments", "check_num", "checks", "check_num"),
    Reference("invoice_payments", "invoice_code", "invoice_lines", "invoice_code"),
    Reference("lms_nodes", "parent_id", "lms_nodes", "node_id", "node_type = 'account'"),
    *[
        Reference(table, "party_key", "parties", "party_key")
        for table in ("invoice_payments", "learners", "assignments", "registration_events", "ledger")
    ],
    Reference("assignments", "sponsor_key", "parties", "party_key"),
    *[
        Reference(table, "term_code", "terms", "term_code")
        for table in ("learners", "assignments", "registration_events", "ledger")
    ],
)


def _values(tables: Mapping[str, DataFrame], references: Iterable[Reference]) -> DataFrame:
    """(reference, value, n, found): every value of each reference column, from one scan per table."""
    by_table: dict[str, list[Reference]] = {}
    for reference in references:
        by_table.setdefault(reference.table, []).append(reference)
    parts = []
    for table, its in by_table.items():
        pairs = F.array(*[F.struct(F.lit(r.name).alias("reference"), F.col(r.column).cast("string").alias("value")) for r in its])
        parts.append(tables[table].select(F.explode(pairs).alias("pair")).select("pair.*"))
    return reduce(DataFrame.unionByName, parts).select("*", F.lit(1).alias("n"), F.lit(False).alias("found"))


def _targets(tables: Mapping[str, DataFrame], references: Iterable[Reference]) -> DataFrame:
    """(reference, value, n, found): the values that each reference may hold, each target column read once."""
    by_target: dict[tuple[str, str, str], list[str]] = {}
    for r in references:
        by_target.setdefault((r.target, r.target_column, r.only), []).append(r.name)
    parts = []
    for (table, column, only), names in by_target.items():
        values = tables[table].where(only).select(F.col(column).cast("string").alias("value"))
        parts.append(values.select(F.explode(F.array(*map(F.lit, names))).alias("reference"), "value"))
    return reduce(DataFrame.unionByName, parts).select("*", F.lit(0).alias("n"), F.lit(True).alias("found"))


def checked_values(tables: Mapping[str, DataFrame], references: Iterable[Reference] = REFERENCES) -> DataFrame:
    """(reference, value, n, broken): every value of each reference column and its rows.

    Values and targets meet in one aggregation, so each task sends a value once
    however many rows hold it.
    """
    references = tuple(references)
    both = _values(tables, references).unionByName(_targets(tables, references))
    met = both.groupBy("reference", "value").agg(F.sum("n").alias("n"), F.max("found").alias("found"))
    return met.where("n > 0").select("reference", "value", "n", (F.col("value").isNotNull() & ~F.col("found")).alias("broken"))


def broken_values(checked: DataFrame) -> DataFrame:
    """The checked values that point to nothing.

    Up to ``SENT_VALUES`` go to every task that looks for their rows, so the
    tables themselves are not shuffled.
    """
    broken = checked.where("broken")
    return F.broadcast(broken) if broken.count() <= SENT_VALUES else broken


def reference_report(checked: DataFrame, references: Iterable[Reference] = REFERENCES) -> DataFrame:
    """Rows, nulls and broken values per reference, also of those without any row."""
    names = F.explode(F.array(*[F.lit(r.name) for r in references])).alias("reference")
    every = checked.sparkSession.range(1).select(names)

    def rows(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0)).cast("bigint")

    return every.join(checked, "reference", "left").groupBy("reference").agg(
        rows("true").alias("rows"), rows("value is null").alias("nulls"), rows("broken").alias("broken")
    )


def broken_rows(table: DataFrame, name: str, broken: DataFrame, references: Iterable[Reference] = REFERENCES) -> DataFrame:
    """The table's rows that break a reference, once for each that they break,
    with that reference's name in front."""
    its = [r for r in references if r.table == name]
    parts = []
    for r in its:
        values = broken.where(F.col("reference") == r.name).select(F.col("value").cast(table.schema[r.column].dataType).alias("_value"))
        rows = table.join(values, F.col(r.column) == F.col("_value"), "left_semi")
        parts.append(rows.select(F.lit(r.name).alias("reference"), "*"))
    return reduce(DataFrame.unionByName, parts)
