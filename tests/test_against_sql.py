"""Each job with a SQL statement returns the same rows as that statement in DuckDB.

The ``odd`` tables hold nulls, repeated rows and records without keys; a job
that stops on a blank key there must stop only because the view has one.
"""

import pytest

from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_root
from tidemark import jobs, sql
from tidemark.operators.reconcile import BlankTargetKey

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, name, scale):
    if not (data_root() / scale).is_dir():
        pytest.skip(f"no {scale} tables in this data folder")
    tables_dir = str(data_root() / scale)
    try:
        df = getattr(jobs, name)(spark, tables_dir)
    except BlankTargetKey:
        _, blanks = duckdb_rows(tables_dir, sql.statement("blank_target_keys"))
        assert blanks, f"{name} stopped on a blank key, but the views have none"
        return
    assert_same(df, tables_dir, sql.statement(name))
