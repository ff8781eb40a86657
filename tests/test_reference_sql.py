"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quarry.oracles import ORACLES
from quarry.plans import jobs
from tests.oracle_compare import diff, duck_rows, spark_rows


@pytest.mark.parametrize("which", ["data", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_dir, odd_dir, name, which):
    data_dir = data_dir if which == "data" else odd_dir
    df = getattr(jobs, name)(spark, data_dir)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(ORACLES[name], data_dir, cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"
