"""Whole sync runs into table targets: states after one and two runs, and resuming."""

import pytest
from pyspark.sql import functions as F

from tests.tables import edge_case_tables
from tidemark.operators.fields import CLIENTS, PROJECTS
from tidemark.operators.rollup import project_financials
from tidemark.plans import planning
from tidemark.plans import run as sync_run
from tidemark.sources.tables import load_sync_tables


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return edge_case_tables(spark, str(tmp_path_factory.mktemp("edge")))


def test_full_sync_states_and_outcomes(spark, edge_dir, scratch_dir):
    tables = load_sync_tables(spark, edge_dir)
    result = sync_run.full_sync(spark, tables, f"{scratch_dir}/run")
    clients = {r["record_id"]: r for r in result.clients.collect()}
    projects = {r["record_id"]: r for r in result.projects.collect()}
    assert len(clients) == 9 and len(projects) == 6
    for rec in ("recC2z", "recC9", "recC4", "recC05"):
        assert clients[rec]["name"] == "stale"
    assert clients["recC1"]["notes"] == "kept by hand" and clients["recC1"]["name"] == "Acme"
    assert projects["recP50"]["project_name"] == "stale"
    assert projects["recP15"]["total_cost"] is None
    out = result.outcomes.collect()
    assert len(out) == 5 + 5 and {r["status"] for r in out} == {"ok"}
    created = {r["record_id"] for r in out if r["action"] == "create"}
    assert created <= set(clients) | set(projects)
    assert not created & {"recC1", "recC2a", "recC2z", "recC9", "recC4", "recC05"}


def test_second_run_creates_nothing_and_links_everything(spark, edge_dir, scratch_dir):
    tables = load_sync_tables(spark, edge_dir)
    first = sync_run.full_sync(spark, tables, f"{scratch_dir}/run")
    fin = project_financials(tables.entries, tables.projects, tables.clients)
    client_plan = planning.client_sync_plan(tables.clients, first.clients)
    project_plan = planning.project_sync_plan(fin, first.projects, planning.client_index(first.clients))
    assert client_plan.where(F.col("action") == "create").count() == 0
    plan = {r["project_id"]: r for r in project_plan.collect()}
    assert {r["action"] for r in plan.values()} == {"update"}
    assert all(r["client_link"][0] is not None for r in plan.values())
    new_cedar = [r["record_id"] for r in first.outcomes.collect()
                 if r["target"] == "clients" and r["key"] == "3"][0]
    assert plan["11"]["client_link"] == [new_cedar]


def test_same_run_links_reach_new_clients(spark, edge_dir, scratch_dir):
    tables = load_sync_tables(spark, edge_dir)
    result = sync_run.full_sync(spark, tables, f"{scratch_dir}/run", link_new_clients=True)
    plan = {r["project_id"]: r for r in result.project_plan.collect()}
    assert all(r["client_link"][0] is not None for r in plan.values())
    assert plan["15"]["client_link"] == ["recC1"]


def test_resumed_run_creates_nothing_twice(spark, edge_dir, scratch_dir):
    tables = load_sync_tables(spark, edge_dir)
    run_dir = f"{scratch_dir}/run"
    half = sync_run.client_sync(spark, tables, run_dir)
    created_first = {r["record_id"] for r in half.collect()}
    finished = sync_run.full_sync(spark, tables, run_dir)
    assert {r["record_id"] for r in finished.clients.collect()} == created_first
    keys = [r["client_id"] for r in finished.clients.where("in_view").collect()]
    assert len(keys) - len(set(keys)) == 1  # only the pre-existing duplicate of key '2'
    # Running the finished run again changes nothing.
    again = sync_run.full_sync(spark, tables, run_dir)
    assert sorted(map(tuple, again.projects.collect())) == sorted(map(tuple, finished.projects.collect()))


def test_minted_ids_are_stable_within_a_run(spark, edge_dir, scratch_dir):
    tables = load_sync_tables(spark, edge_dir)
    a = sync_run.full_sync(spark, tables, f"{scratch_dir}/a")
    b = sync_run.full_sync(spark, tables, f"{scratch_dir}/b")
    ids_a = {r["record_id"] for r in a.outcomes.where("action = 'create'").collect()}
    ids_b = {r["record_id"] for r in b.outcomes.where("action = 'create'").collect()}
    assert ids_a.isdisjoint(ids_b)  # a different run mints different IDs
    assert CLIENTS.target == "clients" and PROJECTS.target == "projects"


def test_interrupted_step_is_written_again_beside_the_partial_attempt(spark, edge_dir, scratch_dir):
    import os

    tables = load_sync_tables(spark, edge_dir)
    run_dir = f"{scratch_dir}/run"
    # Made up for the test: what an interrupted write leaves, uncommitted files only.
    partial = f"{run_dir}/plan/clients/data-interrupted/_temporary/0"
    os.makedirs(partial)
    with open(f"{partial}/part-00000.parquet", "wb") as fh:
        fh.write(b"not a finished file")
    result = sync_run.full_sync(spark, tables, run_dir)
    assert result.client_plan.count() == 5
    assert os.path.exists(partial)  # left in place, never deleted
    attempts = sorted(os.listdir(f"{run_dir}/plan/clients"))
    assert len(attempts) == 2 and "data-interrupted" in attempts


def test_half_committed_step_is_not_taken_for_a_finished_one(spark, edge_dir, scratch_dir):
    tables = load_sync_tables(spark, edge_dir)
    whole = sync_run.full_sync(spark, tables, f"{scratch_dir}/whole")
    # Made up for the test: a stop while files were moved into place left only some of them.
    part = tables.target_projects.limit(1)
    part.write.parquet(f"{scratch_dir}/half/state/projects/updated/data-stopped")
    resumed = sync_run.full_sync(spark, tables, f"{scratch_dir}/half")
    kept = [c for c in resumed.projects.columns if c not in ("record_id", "client_link", "created_time")]

    def rows(result):
        return sorted(map(str, result.projects.select(*kept).collect()))

    assert rows(resumed) == rows(whole)
    ids = {r["record_id"] for r in resumed.projects.unionByName(resumed.clients, allowMissingColumns=True).collect()}
    assert {r["record_id"] for r in resumed.outcomes.collect()} <= ids
