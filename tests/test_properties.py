"""Properties that must hold for any input: rankings, plan splits, unmanaged fields."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark import jobs
from tidemark.operators.ordering import with_position
from tidemark.sources import load_sync_tables

rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.integers(0, 10_000)),
    min_size=0,
    max_size=60,
    unique_by=lambda r: r[1],
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 7))
def test_positions_match_a_sort_and_ignore_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "k int, id long").repartition(parts)
    ranked = with_position(df, [F.col("k").desc_nulls_first(), F.col("id").asc()])
    got = sorted((r["position"], r["id"]) for r in ranked.collect())
    nulls_first = sorted(data, key=lambda r: (r[0] is not None, -(r[0] or 0), r[1]))
    assert got == [(i + 1, r[1]) for i, r in enumerate(nulls_first)]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 5))
def test_grouped_positions_restart_per_group(spark, data, parts):
    df = spark.createDataFrame(data, "k int, id long").repartition(parts)
    ranked = with_position(df, [F.col("id").asc()], partition_by=["k"], name="rank")
    by_group = {}
    for r in ranked.collect():
        by_group.setdefault(r["k"], []).append((r["id"], r["rank"]))
    for members in by_group.values():
        members.sort()
        assert [rank for _, rank in members] == list(range(1, len(members) + 1))


def test_plans_split_the_source_and_updates_keep_other_fields(spark):
    tables_dir = str(data_root() / "sf0.01")
    plan = jobs.client_sync_plan(spark, tables_dir)
    clients = jobs.client_fields(spark, tables_dir)
    assert plan.count() == clients.count()
    assert plan.where(F.col("action").isin("update", "create")).count() == plan.count()
    assert plan.where((F.col("action") == "update") == F.col("record_id").isNull()).count() == 0
    before = load_sync_tables(spark, tables_dir).target_projects
    after = jobs.apply_project_updates(spark, tables_dir)
    kept = ["record_id", "seq", "in_view", "project_id", "notes", "created_time"]
    assert sorted(map(tuple, after.select(kept).collect())) == sorted(map(tuple, before.select(kept).collect()))
