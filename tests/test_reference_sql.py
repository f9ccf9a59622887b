"""Every job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from campusflow.plans import catalog
from campusflow.plans.reference_sql import all_sql
from tests.conftest import data_dir, diff, duck, rows_of

JOBS = catalog()
CASES = sorted(all_sql())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, dataset):
    location = data_dir(dataset)
    result = JOBS[name](spark, location)
    con = duck(location)
    rel = con.sql(all_sql()[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in rel.columns]
    expected = rows_of(rel.fetchall())
    actual = rows_of(result.collect())
    assert actual == expected, diff(expected, actual)
