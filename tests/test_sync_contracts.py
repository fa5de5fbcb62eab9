"""Whole-run jobs checked against their plans on the sf0.01 tables, brute force in Python."""

import pytest

from tests.conftest import data_root
from tidemark import jobs
from tidemark.sources.tables import load_sync_tables


@pytest.fixture(scope="module")
def tables_dir():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="module")
def plans(spark, tables_dir):
    clients = [r.asDict() for r in jobs.client_sync_plan(spark, tables_dir).collect()]
    projects = [r.asDict() for r in jobs.project_sync_plan(spark, tables_dir).collect()]
    return clients, projects


def test_full_sync_outcomes_follow_the_plans(spark, tables_dir, plans):
    client_plan, project_plan = plans
    out = [r.asDict() for r in jobs.full_sync(spark, tables_dir).collect()]
    t = load_sync_tables(spark, tables_dir)
    existing = {r["record_id"] for r in t.target_clients.collect()} | {
        r["record_id"] for r in t.target_projects.collect()
    }
    expected = {}
    for target, plan, key in (("clients", client_plan, "client_id"), ("projects", project_plan, "project_id")):
        for action in ("update", "create"):
            rows = sorted((r for r in plan if r["action"] == action), key=lambda r: r["position"])
            for i, r in enumerate(rows):
                expected[(target, r[key])] = (action, i // 10 + 1, r["record_id"])
    assert len(out) == len(expected)
    for r in out:
        action, batch_no, record_id = expected[(r["target"], r["key"])]
        assert (r["action"], r["batch_no"], r["status"]) == (action, batch_no, "ok")
        if action == "update":
            assert r["record_id"] == record_id
        else:
            assert r["record_id"] not in existing
    created = [r["record_id"] for r in out if r["action"] == "create"]
    assert len(created) == len(set(created))


def test_client_sync_keeps_every_row_and_adds_creates(spark, tables_dir, plans):
    client_plan, _ = plans
    before = {r["record_id"]: r.asDict() for r in load_sync_tables(spark, tables_dir).target_clients.collect()}
    after = {r["record_id"]: r.asDict() for r in jobs.client_sync(spark, tables_dir).collect()}
    creates = [p for p in client_plan if p["action"] == "create"]
    updates = {p["record_id"]: p for p in client_plan if p["action"] == "update"}
    assert len(after) == len(before) + len(creates)
    for rec, old in before.items():
        new = after[rec]
        if rec in updates:
            p = updates[rec]
            assert (new["name"], new["client_id"], new["is_active"]) == (p["name"], p["client_id"], p["is_active"])
            assert {k: new[k] for k in ("seq", "in_view", "notes", "created_time")} == {
                k: old[k] for k in ("seq", "in_view", "notes", "created_time")}
        else:
            assert new == old
    added = [r for k, r in after.items() if k not in before]
    top = max(r["seq"] for r in before.values())
    assert sorted(r["client_id"] for r in added) == sorted(p["client_id"] for p in creates)
    assert all(r["seq"] > top and r["in_view"] and r["notes"] is None for r in added)
    assert len({r["seq"] for r in added}) == len(added)


def test_project_sync_never_rewrites_project_id(spark, tables_dir, plans):
    _, project_plan = plans
    before = {r["record_id"]: r.asDict() for r in load_sync_tables(spark, tables_dir).target_projects.collect()}
    after = {r["record_id"]: r.asDict() for r in jobs.project_sync(spark, tables_dir).collect()}
    updates = {p["record_id"]: p for p in project_plan if p["action"] == "update"}
    assert len(after) == len(before) + sum(p["action"] == "create" for p in project_plan)
    for rec, old in before.items():
        assert after[rec]["project_id"] == old["project_id"]
        if rec in updates:
            p = updates[rec]
            for col in ("project_name", "client_link", "is_active", "client_id", "total_cost", "total_billing"):
                assert after[rec][col] == p[col]


def test_rerun_plan_updates_everything_and_links_everything(spark, tables_dir, plans):
    _, project_plan = plans
    rerun = {r["project_id"]: r.asDict() for r in jobs.rerun_sync_plan(spark, tables_dir).collect()}
    first = {p["project_id"]: p for p in project_plan}
    assert set(rerun) == set(first)
    for key, r in rerun.items():
        assert r["action"] == "update" and r["client_link"][0] is not None
        for col in ("project_name", "is_active", "client_id", "total_cost", "total_billing", "position"):
            assert r[col] == first[key][col]
        if first[key]["action"] == "update":
            assert r["record_id"] == first[key]["record_id"]
        if first[key]["client_link"][0] is not None:
            assert r["client_link"] == first[key]["client_link"]


def test_same_run_links_reach_created_clients(spark, tables_dir, plans):
    client_plan, project_plan = plans
    created = {p["client_id"] for p in client_plan if p["action"] == "create"}
    first = {p["project_id"]: p for p in project_plan}
    links = {r["project_id"]: r.asDict() for r in jobs.same_run_links(spark, tables_dir).collect()}
    assert set(links) == set(first)
    for key, r in links.items():
        assert r["client_link"][0] is not None
        assert r["linked_new"] == (first[key]["client_id"] in created)
        if not r["linked_new"]:
            assert r["client_link"] == first[key]["client_link"]


def test_apply_creates_jobs_add_exactly_the_creates(spark, tables_dir, plans):
    client_plan, project_plan = plans
    t = load_sync_tables(spark, tables_dir)
    clients = jobs.apply_client_creates(spark, tables_dir)
    projects = jobs.apply_project_creates(spark, tables_dir)
    assert clients.count() == t.target_clients.count() + sum(p["action"] == "create" for p in client_plan)
    assert projects.count() == t.target_projects.count() + sum(p["action"] == "create" for p in project_plan)
    ids = [r["record_id"] for r in projects.collect()]
    assert len(ids) == len(set(ids))
