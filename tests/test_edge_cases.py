"""Edge cases of the roll-up and the reconcile steps on small invented tables."""

import json

import pytest
from pyspark.sql import functions as F

from tests.tables import edge_case_tables, tclient, tproject, write_tables
from tidemark import jobs
from tidemark.operators.reconcile import BlankTargetKey
from tidemark.sources.tables import SchemaMismatch


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return edge_case_tables(spark, str(tmp_path_factory.mktemp("edge")))


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_project_financials_totals_rounding_and_order(spark, edge_dir):
    rows = by(jobs.project_financials(spark, edge_dir), "project_id")
    assert set(rows) == {10, 11, 12, 13, 15}
    assert rows[10]["total_cost"] == 175.0 and rows[10]["total_billing"] == 200.0
    assert rows[11]["total_cost"] == 1.01 and rows[11]["total_billing"] == 2.68
    assert rows[12]["total_cost"] is None and rows[12]["total_billing"] is None
    assert rows[13]["total_cost"] == -0.13 and rows[13]["total_billing"] == 0.0
    assert rows[15]["total_cost"] is None and rows[15]["total_billing"] == 480.0
    order = sorted(rows, key=lambda k: rows[k]["position"])
    assert order == [15, 10, 11, 12, 13]


def test_dropped_entries_and_projects(spark, edge_dir):
    dropped = {r["id"]: r["reason"] for r in jobs.dropped_entries(spark, edge_dir).collect()}
    assert dropped == {5: "unknown_client", 6: "unknown_project", 7: "no_project"}
    projects = jobs.dropped_projects(spark, edge_dir).collect()
    assert [(r["project_id"], r["reason"], r["entry_rows"]) for r in projects] == [
        (14, "unknown_client", 1)
    ]


def test_entries_full_join_keeps_both_sides(spark, edge_dir):
    df = jobs.entries_full_join(spark, edge_dir)
    assert df.count() == 9 + 1  # every entry, plus project 12 which has none
    assert df.where(F.col("id").isNull()).count() == 2  # entries of projects 77 and null


def test_client_plan_exact_text_keys_and_last_record(spark, edge_dir):
    plan = by(jobs.client_sync_plan(spark, edge_dir), "client_id")
    assert plan["1"]["action"] == "update" and plan["1"]["record_id"] == "recC1"
    assert plan["2"]["record_id"] == "recC2a"
    for key in ("3", "4", "5"):
        assert plan[key]["action"] == "create" and plan[key]["record_id"] is None
    # binary order: 'Acme', 'Birch', 'Cedar', 'alder', then the null name
    assert sorted(plan, key=lambda k: plan[k]["position"]) == ["1", "2", "3", "4", "5"]


def test_collated_order(spark, edge_dir):
    rows = by(jobs.clients_by_collated_name(spark, edge_dir), "client_id")
    assert sorted(rows, key=lambda k: rows[k]["position"]) == [1, 4, 2, 3, 5]


def test_project_plan_links(spark, edge_dir):
    plan = by(jobs.project_sync_plan(spark, edge_dir), "project_id")
    assert plan["15"]["client_link"] == ["recC1"]
    assert plan["11"]["client_link"] == [None]
    assert plan["12"]["client_link"] == ["recC2a"]
    assert plan["12"]["action"] == "create" and plan["13"]["action"] == "create"
    assert plan["10"]["record_id"] == "recP10"
    pending = by(jobs.pending_links(spark, edge_dir), "project_id")
    assert set(pending) == {"11", "13"} and all(r["client_created"] for r in pending.values())


def test_payloads_keep_explicit_nulls(spark, edge_dir):
    docs = {(r["target"], r["key"]): json.loads(r["payload"])
            for r in jobs.record_payloads(spark, edge_dir).collect()}
    assert docs[("projects", "15")] == {
        "id": "recP15",
        "fields": {"Project Name": "Undated", "Client Name": ["recC1"], "Is Active?": True,
                   "client_id": "1", "total_cost": None, "total_billing": 480.0},
    }
    assert docs[("projects", "13")]["fields"]["project_id"] == "13"
    assert "id" not in docs[("projects", "13")]
    assert docs[("clients", "5")] == {"fields": {"Name": None, "client_id": "5", "Is Active?": None}}


def test_apply_updates_overwrites_with_nulls_and_keeps_the_rest(spark, edge_dir):
    after = by(jobs.apply_project_updates(spark, edge_dir), "record_id")
    assert set(after) == {"recP10", "recP11", "recP15", "recP50"}
    assert after["recP15"]["total_cost"] is None
    assert after["recP10"]["notes"] == "kept by hand"
    assert after["recP50"]["project_name"] == "stale"
    assert after["recP10"]["project_id"] == "10"
    clients = by(jobs.apply_client_updates(spark, edge_dir), "record_id")
    assert clients["recC2z"]["name"] == "stale" and clients["recC2a"]["name"] == "Birch"
    assert clients["recC1"]["notes"] == "kept by hand"


def test_apply_creates_appends_new_records(spark, edge_dir):
    after = jobs.apply_client_creates(spark, edge_dir).collect()
    new = [r for r in after if r["created_time"].year != 2019]
    assert len(after) == 6 + 3 and {r["client_id"] for r in new} == {"3", "4", "5"}
    assert min(r["seq"] for r in new) > 6 and len({r["seq"] for r in new}) == 3
    assert len({r["record_id"] for r in after}) == 9
    assert all(r["in_view"] and r["notes"] is None for r in new)


def test_write_batch_sizes(spark, tmp_path):
    # 25 new clients, 11 matched clients and no projects: sizes per action.
    from tests.tables import client
    clients = [client(i, f"c{i:03d}") for i in range(1, 37)]
    targets = [tclient(f"rec{i}", str(i), i) for i in range(26, 37)]
    folder = write_tables(spark, str(tmp_path), client_accounts=clients, target_clients=targets)
    batches = jobs.write_batches(spark, folder).collect()
    sizes = {(r["target"], r["action"]): [] for r in batches}
    for r in sorted(batches, key=lambda r: r["batch_no"]):
        sizes[(r["target"], r["action"])].append(r["size"])
    assert sizes == {("clients", "create"): [10, 10, 5], ("clients", "update"): [10, 1]}
    first = [r for r in batches if r["action"] == "create" and r["batch_no"] == 1][0]
    assert first["keys"] == [str(i) for i in range(1, 11)]
    summary = by(jobs.sync_summary(spark, folder), "target")
    assert summary["clients"]["update_batches"] == 2 and summary["clients"]["create_batches"] == 3
    assert summary["projects"]["updates"] == 0 and summary["projects"]["create_batches"] == 0


def test_blank_key_in_view_stops_plans(spark, tmp_path):
    from tests.tables import client
    folder = write_tables(
        spark, str(tmp_path),
        client_accounts=[client(1, "A")],
        target_clients=[tclient("recA", "1", 1), tclient("recX", None, 2),
                        tclient("recH", "", 3, in_view=False)],
        target_projects=[tproject("recP", "", 1)],
    )
    blanks = {(r["target"], r["record_id"]) for r in jobs.blank_target_keys(spark, folder).collect()}
    assert blanks == {("clients", "recX"), ("projects", "recP")}
    for job in (jobs.client_sync_plan, jobs.project_sync_plan, jobs.client_key_index,
                jobs.target_scan, jobs.full_sync):
        with pytest.raises(BlankTargetKey):
            job(spark, folder)


def test_target_checks(spark, edge_dir):
    dups = {(r["target"], r["record_id"]): r["winner_record_id"]
            for r in jobs.duplicate_target_records(spark, edge_dir).collect()}
    assert dups == {("clients", "recC2z"): "recC2a"}
    hidden = {(r["target"], r["key"]) for r in jobs.hidden_target_matches(spark, edge_dir).collect()}
    assert hidden == {("clients", "4")}
    stale = {(r["target"], r["key"]) for r in jobs.stale_target_records(spark, edge_dir).collect()}
    assert stale == {("clients", "9"), ("clients", "05"), ("projects", "50")}


def test_changed_fields(spark, edge_dir):
    changed = by(jobs.changed_projects(spark, edge_dir), "project_id")
    assert changed["15"]["changed"] == [
        "Project Name", "Client Name", "Is Active?", "client_id", "total_cost", "total_billing"
    ]


def test_source_scan_rejects_wrong_types(spark, tmp_path):
    bad = spark.createDataFrame([(1, "2.0")], "project_id long, hours string")
    bad.write.parquet(f"{tmp_path}/time_entries.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.source_scan(spark, str(tmp_path))


def test_apply_plan_updates_then_creates(spark, edge_dir):
    from datetime import datetime, timezone

    from tidemark.operators.fields import CLIENTS
    from tidemark.sinks.table import apply_plan
    from tidemark.sources.tables import load_sync_tables

    tables = load_sync_tables(spark, edge_dir)
    plan = jobs.client_sync_plan(spark, edge_dir)
    when = datetime(2027, 1, 1, tzinfo=timezone.utc)
    after = {r["record_id"]: r for r in apply_plan(tables.target_clients, plan, CLIENTS, "run1", when).collect()}
    assert len(after) == 9
    assert after["recC2a"]["name"] == "Birch" and after["recC2z"]["name"] == "stale"
    new = [r for r in after.values() if r["created_time"].year == 2027]
    assert sorted(r["client_id"] for r in new) == ["3", "4", "5"]


def test_two_updates_of_one_record_are_rejected(spark, edge_dir):
    from tidemark.operators.fields import CLIENTS
    from tidemark.sinks.table import ConflictingUpdates, apply_updates
    from tidemark.sources.tables import load_sync_tables

    plan = jobs.client_sync_plan(spark, edge_dir)
    twice = plan.unionByName(plan.where(F.col("client_id") == "1"))
    with pytest.raises(ConflictingUpdates):
        apply_updates(load_sync_tables(spark, edge_dir).target_clients, twice, CLIENTS)
