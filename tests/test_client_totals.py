"""Client totals by hand, on small tables."""

from tidemark.operators.rollup import client_totals


def test_totals_are_rounded_once_and_null_without_amounts(spark):
    entry = "project_id long, hours double, cost_rate double, billable_rate double"
    entries = spark.createDataFrame(
        [(1, 1.0, 0.004, 10.0), (2, 1.0, 0.004, None), (2, -1.0, None, 4.0), (3, 5.0, None, None), (9, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0)], entry
    )
    projects = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None), (9, 99)], "id long, client_id long")
    clients = spark.createDataFrame([(7, "A"), (8, "A"), (6, None)], "id long, name string")
    found = {tuple(r) for r in client_totals(entries, projects, clients).collect()}
    assert found == {(7, "A", 0.01, 6.0), (8, "A", None, None), (6, None, None, None)}
