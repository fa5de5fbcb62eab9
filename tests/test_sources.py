"""Schema-checked readers."""

import pytest

from tests.conftest import data_root
from tidemark import schemas
from tidemark.sources import SchemaMismatch, read_table, validate_schema


def test_read_table_keeps_only_requested_columns(spark):
    path = str(data_root() / "sf0.001" / "time_entries.parquet")
    df = read_table(spark, path, schemas.TIME_ENTRIES, ["project_id", "hours"])
    assert df.columns == ["project_id", "hours"]
    assert df.count() > 0


def test_missing_and_mistyped_columns_are_reported_together(spark):
    stored = spark.createDataFrame([(1, "x")], "project_id long, hours string").schema
    with pytest.raises(SchemaMismatch) as err:
        validate_schema(stored, schemas.TIME_ENTRIES, ["project_id", "hours", "cost_rate"])
    assert "hours: stored as string" in str(err.value) and "cost_rate: missing" in str(err.value)


def test_undeclared_column_is_a_programming_error():
    with pytest.raises(KeyError):
        validate_schema(schemas.TIME_ENTRIES, schemas.TIME_ENTRIES, ["no_such_column"])
