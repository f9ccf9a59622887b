"""Parallel extracts from a relational database over JDBC.

A single connection that fetches a whole table row by row does not scale.
Here the table is cut into key ranges, one JDBC query per range, and each
range is read by its own task.  Ranges come from a key column; where one
key value holds a large share of the rows (a third-party billing account in
the ledger), the heavy values get their own slices split further on a
second column, so no single task reads the hot account alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(
    column: str,
    lower: int,
    upper: int,
    slices: int,
    hot_keys: Sequence[int] = (),
    split_column: str | None = None,
    split_slices: int = 1,
) -> list[str]:
    """WHERE clauses that cover every row exactly once.

    ``[lower, upper)`` on ``column`` is cut into ``slices`` ranges; rows
    outside it and NULL keys get clauses of their own, so nothing is lost
    whatever the bounds.  Each hot key is taken out of its range and split
    into ``split_slices`` buckets by the non-negative remainder of
    ``split_column``.
    """
    if slices < 1 or upper <= lower:
        raise ValueError("need at least one slice and lower < upper")
    step = max(1, -(-(upper - lower) // slices))
    hot = sorted(set(int(k) for k in hot_keys))
    not_hot = f" AND {column} NOT IN ({', '.join(str(k) for k in hot)})" if hot else ""
    clauses = [f"{column} < {lower}{not_hot}"]
    start = lower
    while start < upper:
        end = min(start + step, upper)
        clauses.append(f"{column} >= {start} AND {column} < {end}{not_hot}")
        start = end
    clauses.append(f"{column} >= {upper}{not_hot}")
    clauses.append(f"{column} IS NULL")
    for key in hot:
        if split_column and split_slices > 1:
            for b in range(split_slices):
                clauses.append(
                    f"{column} = {key} AND MOD(MOD({split_column}, {split_slices}) + {split_slices}, {split_slices}) = {b}"
                )
            clauses.append(f"{column} = {key} AND {split_column} IS NULL")
        else:
            clauses.append(f"{column} = {key}")
    return clauses


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: Sequence[str],
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Rows of ``table``, one partition per predicate."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)


def extract_to_lake(df: DataFrame, path: str) -> None:
    """Land an extract as a Parquet table (a new folder per extract)."""
    df.write.mode("errorifexists").parquet(path)
