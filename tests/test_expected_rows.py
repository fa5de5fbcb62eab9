"""Hand-written results of single steps on the small edge-case tables. All rows are made up."""

import datetime as dt
import json

import pytest

from tests.tables import client, edge_case_tables, entry, project, tclient, tproject, ts, write_tables
from tidemark import jobs
from tidemark.operators.duplicates import duplicate_groups, merged_target, relinked_projects
from tidemark.operators.fields import CLIENTS, PROJECTS
from tidemark.sources.tables import load_sync_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return edge_case_tables(spark, str(tmp_path_factory.mktemp("edge") / "in"))


ALL_FIELDS = [
    ("10", "update", None, "Site", ["recC1"], True, "1", 175.0, 200.0),
    ("11", "update", None, "App", [None], True, "3", 1.01, 2.68),
    ("12", "create", "12", "Audit", ["recC2a"], False, "2", None, None),
    ("13", "create", "13", "Brand", [None], True, "3", -0.13, 0.0),
    ("15", "update", None, "Undated", ["recC1"], True, "1", None, 480.0),
]
EXPECTED = {
    "entry_amounts": [
        (10, 100.0, 200.0), (10, 75.0, None), (11, 0.5 * 2.01, 0.5 * 5.35), (13, -0.125, 0.0), (14, 10.0, 20.0),
        (77, 10.0, 20.0), (None, 10.0, 20.0), (15, None, 240.0), (15, None, 240.0),
    ],
    "projects_clients_join": [
        (10, "Site", True, 10, 1, "Acme"), (11, "App", True, 9, 3, "Cedar"), (12, "Audit", False, 8, 2, "Birch"),
        (13, "Brand", True, 7, 3, "Cedar"), (15, "Undated", True, None, 1, "Acme"),
    ],
    "projects_newest_first": [(15, None, 1), (10, 10, 2), (11, 9, 3), (12, 8, 4), (13, 7, 5), (14, 6, 6)],
    "project_key_index": [("10", "recP10", 1), ("11", "recP11", 1), ("15", "recP15", 1), ("50", "recP50", 1)],
    "matched_clients": [(1, "Acme", True), (2, "Birch", False)],
    "unmatched_clients": [(3, "Cedar", True), (4, "alder", True), (5, None, None)],
    "matched_projects": [(10, "Site", 175.0, 200.0), (11, "App", 1.01, 2.68), (15, "Undated", None, 480.0)],
    "unmatched_projects": [(12, "Audit", None, None), (13, "Brand", -0.13, 0.0)],
    "client_record_ids": [(1, "recC1"), (2, "recC2a"), (3, None), (4, None), (5, None)],
    "project_record_ids": [(10, "recP10"), (11, "recP11"), (12, None), (13, None), (15, "recP15")],
    "project_client_links": [(10, 1, ["recC1"]), (11, 3, [None]), (12, 2, ["recC2a"]), (13, 3, [None]), (15, 1, ["recC1"])],
    "project_fields": ALL_FIELDS,
    "changed_clients": [("1", "recC1", ["Name", "Is Active?"]), ("2", "recC2a", ["Name", "Is Active?"])],
}


def plain(value):
    if isinstance(value, dt.datetime):
        return value.day
    return value + 0.0 if isinstance(value, float) else value  # no negative zero


@pytest.mark.parametrize("name", EXPECTED)
def test_single_steps(spark, folder, name):
    found = [tuple(plain(v) for v in row) for row in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(EXPECTED[name], key=repr)


def test_request_bodies(spark, folder):
    def client_doc(name, key, active):
        return {"fields": {"Name": name, "client_id": key, "Is Active?": active}}

    names = ["project_id", "Project Name", "Client Name", "Is Active?", "client_id", "total_cost", "total_billing"]
    docs = {row[0]: {"fields": dict(zip(names, row[2:]))} for row in ALL_FIELDS}
    for key in ("10", "11", "15"):
        docs[key] = {"id": f"recP{key}", "fields": {k: v for k, v in docs[key]["fields"].items() if k != "project_id"}}
    expected = {
        ("clients", "update"): [{"id": "recC1"} | client_doc("Acme", "1", True), {"id": "recC2a"} | client_doc("Birch", "2", False)],
        ("clients", "create"): [client_doc("Cedar", "3", True), client_doc("alder", "4", True), client_doc(None, "5", None)],
        ("projects", "update"): [docs["15"], docs["10"], docs["11"]],
        ("projects", "create"): [docs["12"], docs["13"]],
    }
    rows = jobs.batch_payloads(spark, folder).collect()
    assert {(r["target"], r["action"]): json.loads(r["records"]) for r in rows} == expected
    assert {r["batch_no"] for r in rows} == {1}


def test_records_of_one_key_are_merged(spark, scratch_dir):
    folder = write_tables(
        spark,
        f"{scratch_dir}/in",
        client_accounts=[client(1, "A"), client(2, "B")],
        target_clients=[
            tclient("a", "1", 5, notes="late"), tclient("b", "1", 2, notes=" first"), tclient("c", "1", 3, notes=""),
            tclient("d", "1", 4, notes=" first"), tclient("e", "1", 9, in_view=False, notes="hidden"),
            tclient("f", "2", 6), tclient("g", "2", 7), tclient("h", "1 ", 8), tclient("i", None, 10), tclient("j", "", 11), tclient("k", "", 12),
        ],
        target_projects=[
            tproject("p", "10", 1) | {"client_link": ["b", "x", "f"]}, tproject("q", "11", 2) | {"client_link": None},
            tproject("r", "12", 3) | {"client_link": [None]}, tproject("s", "13", 4, in_view=False) | {"client_link": ["d"]},
            tproject("t", "14", 5) | {"client_link": []}, tproject("u", "14", 6) | {"client_link": ["a"]},
        ],
    )
    found = sorted(map(tuple, jobs.merge_duplicate_records(spark, folder).collect()))
    assert found == [
        ("clients", "1", "a", ["b", "c", "d"], " first\nlate"),
        ("clients", "2", "g", ["f"], None),
        ("projects", "14", "u", ["t"], None),
    ]
    t = load_sync_tables(spark, folder)
    groups = duplicate_groups(t.target_clients, CLIENTS)

    def changes(before, after):
        old, new = ({r["record_id"]: r.asDict() for r in df.collect()} for df in (before, after))
        assert set(old) == set(new)
        return {k: {c: v for c, v in new[k].items() if v != old[k][c]} for k in old if new[k] != old[k]}

    assert changes(t.target_clients, merged_target(t.target_clients, groups)) == {
        "a": {"notes": " first\nlate"}, "b": {"in_view": False}, "c": {"in_view": False}, "d": {"in_view": False}, "f": {"in_view": False},
    }
    relinked = relinked_projects(t.target_projects, groups)
    assert changes(t.target_projects, relinked) == {"p": {"client_link": ["a", "x", "g"]}, "s": {"client_link": ["a"]}}
    merged = merged_target(relinked, duplicate_groups(relinked, PROJECTS))
    assert changes(relinked, merged) == {"t": {"in_view": False}}


def test_missing_rates_are_estimated(spark, scratch_dir):
    def spent(project_id, user, day, hours, cost, bill, billable=True):
        return entry(1, project_id, hours, cost, bill) | {"user_id": user, "spent_date": dt.date(2024, 3, day), "is_billable": billable}

    folder = write_tables(
        spark,
        f"{scratch_dir}/in",
        client_accounts=[client(1, "A")],
        projects=[project(1, "p", 1, ts(1)) | {"hourly_rate": 90.0}, project(2, "q", 1, ts(1)), project(3, "r", 9, ts(1)), project(4, "s", 1, ts(1))],
        time_entries=[
            spent(1, 7, 5, 1.0, None, 5.0), spent(1, 7, 1, 2.0, None, 5.0), spent(99, 7, 3, 1.0, 10.0, 5.0), spent(99, 7, 3, 1.0, 30.0, 5.0),
            spent(2, 8, 1, 2.0, None, None), spent(2, 7, 9, 0.5, None, None, False), spent(1, 8, 2, 1.0, 4.0, None) | {"user_id": 9},
            spent(1, 7, 5, None, None, None), spent(3, 7, 5, 1.0, None, None), spent(4, 6, 5, 1.0, 1.0, 1.0),
        ],
    )
    found = {r["project_id"]: tuple(r)[1:] for r in jobs.missing_rate_amounts(spark, folder).collect()}
    assert found == {1: (90.0, 90.0, 0), 2: (15.0, None, 1)}


def test_billing_that_changed_after_the_close(spark, scratch_dir):
    def version(id, project_id, hours, spent, created, updated):
        day = [dt.datetime(2024, m, d, tzinfo=dt.timezone.utc) for m, d in (spent, created, updated)]
        row = entry(id, project_id, hours, 1.0, 10.0)
        return row | {"spent_date": day[0].date(), "created_at": day[1], "updated_at": day[2]}

    folder = write_tables(
        spark,
        f"{scratch_dir}/in",
        time_entries=[
            version(1, 1, 1.0, (1, 31), (2, 1), (2, 4)), version(1, 1, 2.0, (1, 31), (2, 1), (2, 5)),  # corrected at the close
            version(2, 2, 1.0, (1, 9), (1, 9), (1, 9)), version(2, 3, 1.0, (1, 9), (1, 9), (3, 1)),    # moved later
            version(3, 4, 3.0, (1, 9), (2, 5), (2, 5)),                                                  # logged late
            version(4, 5, 3.0, (1, 9), (2, 4), (2, 9)),                                                  # its first version came later
            version(5, 6, 3.0, (1, 9), (1, 9), (1, 9)), version(5, 6, 4.0, (1, 9), (1, 9), (2, 4)),     # corrected before
            version(6, None, 3.0, (1, 9), (2, 9), (2, 9)),
            version(7, 7, 1.0, (1, 9), (1, 9), (1, 9)), version(7, 7, 1.0, (2, 9), (1, 9), (2, 20)),    # moved to February
        ],
    )
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    found = sorted(map(tuple, jobs.restated_months(spark, folder).collect()))
    assert found == [(1, january, 10.0, 20.0, 0), (2, january, 10.0, None, 0), (3, january, None, 10.0, 0), (4, january, None, 30.0, 1), (7, january, 10.0, None, 0)]
    assert all(month != february for _, month, *_ in found)
