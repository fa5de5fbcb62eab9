"""Runs that write only changes, and key repairs and budgets, on hand-written tables. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.tables import client, edge_case_tables, entry, project, tclient, tproject, ts, write_tables
from tidemark import jobs
from tidemark.operators.fields import CLIENTS, PROJECTS
from tidemark.operators.reconcile import BlankTargetKey
from tidemark.operators.repairs import key_repairs, repaired_target
from tidemark.plans.planning import client_sync_plan
from tidemark.plans.run import changes_only_sync
from tidemark.sources.tables import SyncTables, load_sync_tables


def test_only_changes_are_written_and_a_second_run_writes_nothing(spark, scratch_dir):
    t = load_sync_tables(spark, edge_case_tables(spark, f"{scratch_dir}/in"))
    # Acme's record is up to date already, Birch's only lacks its name.
    new = F.when(F.col("record_id") == "recC1", "Acme").otherwise(F.col("name"))
    active = F.when(F.col("record_id") == "recC1", True).when(F.col("record_id") == "recC2a", False)
    before = t.target_clients.withColumn("name", new).withColumn("is_active", active)
    t = SyncTables.of(t.clients, t.projects, t.entries, before, t.target_projects)
    first = changes_only_sync(spark, t, f"{scratch_dir}/run1")
    rows = {(r["target"], r["key"]): r for r in first.outcomes.collect()}
    all_client, all_project = [f.name for f in CLIENTS.fields], [f.name for f in PROJECTS.fields]
    written = {k: (r["action"], r["fields"], r["batch_no"]) for k, r in rows.items()}
    assert written == {
        ("clients", "2"): ("update", ["Name"], 1),
        ("clients", "3"): ("create", all_client, 1),
        ("clients", "4"): ("create", all_client, 1),
        ("clients", "5"): ("create", all_client, 1),
        ("projects", "10"): ("update", all_project[1:], 1),
        ("projects", "11"): ("update", all_project[1:], 1),
        ("projects", "15"): ("update", all_project[1:], 1),
        ("projects", "12"): ("create", all_project, 1),
        ("projects", "13"): ("create", all_project, 1),
    }
    links = {r["project_id"]: r["client_link"] for r in first.projects.collect()}
    assert links["11"] == links["13"] == [rows["clients", "3"]["record_id"]]
    assert {r["record_id"]: r["notes"] for r in first.clients.collect()}["recC1"] == "kept by hand"
    again = SyncTables.of(t.clients, t.projects, t.entries, first.clients, first.projects)
    assert changes_only_sync(spark, again, f"{scratch_dir}/run2").outcomes.isEmpty()


def test_a_blank_key_stops_the_run(spark, scratch_dir):
    folder = write_tables(spark, f"{scratch_dir}/in", client_accounts=[client(1, "A")], target_projects=[tproject("recX", "", 1)])
    with pytest.raises(BlankTargetKey):
        jobs.changes_only_sync(spark, folder)


def test_repaired_keys_match_in_the_next_run(spark, scratch_dir):
    keys = {"a": "05", "b": " 5.0 ", "c": "6 ", "d": "6", "e": "07.0", "f": "8.00", "g": "\t8", "h": "99 ", "i": None, "j": "", "k": "000", "l": "0010"}
    target = [tclient(record, key, seq) for seq, (record, key) in enumerate(keys.items(), 1)]
    target.append(tclient("z", "5 ", 50, in_view=False))
    folder = write_tables(
        spark,
        f"{scratch_dir}/in",
        client_accounts=[client(i, f"c{i}") for i in (0, 5, 6, 7, 8, 10)],
        projects=[project(20, "known", 5, ts(1)), project(21, "unknown client", 77, ts(1))],
        target_clients=target,
        target_projects=[tproject("p", "20.0", 1), tproject("q", "021", 2)],
    )
    found = {(r["record_id"], r["key"], r["source_key"], r["repaired"]) for r in jobs.key_repairs(spark, folder).collect()}
    assert found == {
        ("a", "05", "5", False),
        ("b", " 5.0 ", "5", True),
        ("c", "6 ", "6", False),
        ("e", "07.0", "7", True),
        ("k", "000", "0", True),
        ("l", "0010", "10", True),
        ("p", "20.0", "20", True),
    }
    t = load_sync_tables(spark, folder)
    repairs = key_repairs(t.target_clients, t.clients.select(F.col("id").cast("string").alias("key")), CLIENTS)
    after = repaired_target(t.target_clients, repairs, CLIENTS)
    old, new = ({r["record_id"]: r.asDict() for r in df.collect()} for df in (t.target_clients, after))
    changed = {"b": "5", "e": "7", "k": "0", "l": "10"}
    assert new == {k: r | ({"client_id": changed[k]} if k in changed else {}) for k, r in old.items()}
    fine = after.where("client_id != ''")
    plan = {r["client_id"]: r["record_id"] for r in client_sync_plan(t.clients, fine).collect()}
    assert plan == {"0": "k", "5": "b", "6": "d", "7": "e", "8": None, "10": "l"}


def test_first_day_over_budget(spark, scratch_dir):
    def spent(id, project_id, day, hours, rate=100.0):
        return entry(id, project_id, hours, 1.0, rate) | {"spent_date": dt.date(2024, 3, day)}

    budgets = {1: 250.0, 2: 100.0, 3: 100.0, 4: None, 5: 10.0, 6: 0.0, 7: -5.0}
    folder = write_tables(
        spark,
        f"{scratch_dir}/in",
        projects=[project(i, "p", 99, ts(1)) | {"budget": b} for i, b in budgets.items()],
        time_entries=[
            spent(1, 1, 1, 1.0), spent(2, 1, 3, 2.0), spent(2, 1, 3, 2.0), spent(3, 1, 5, -4.0),  # over, then corrected
            spent(4, 2, 1, 1.0), spent(5, 2, 2, None), spent(6, 2, 3, 9.0, None),                  # equal is not over
            spent(7, 3, 2, 5.0), spent(8, 3, 2, -4.5), spent(9, 3, 1, 0.5),                        # whole days count
            spent(10, 4, 1, 9.0), spent(11, None, 1, 9.0),
            spent(12, 6, 4, None), spent(13, 6, 5, 0.25, 0.02),                                    # 0.005 rounds to a cent
            spent(14, 7, 6, 0.0),
        ],
    )
    found = {r["project_id"]: tuple(r)[1:] for r in jobs.budget_overruns(spark, folder).collect()}
    assert found == {
        1: (250.0, dt.date(2024, 3, 3), 500.0, 100.0),
        6: (0.0, dt.date(2024, 3, 5), 0.01, 0.01),
        7: (-5.0, dt.date(2024, 3, 6), 0.0, 0.0),
    }
