"""Each batch job equals its independent DuckDB statement on the test tables."""

from __future__ import annotations

import pytest

from tables import assert_same_rows, duck, scale_dir
from fanlens import jobs
from fanlens.plans.duckdb_sql import BY_QUERY


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_sql(spark, name, scale):
    base = scale_dir(scale)
    result = getattr(jobs, name)(spark, base)
    expected = duck(base).execute(BY_QUERY[name])
    expected_columns = [d[0] for d in expected.description]
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected.fetchall())
