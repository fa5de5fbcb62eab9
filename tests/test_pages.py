"""Target snapshots read from landed list pages."""

import json

import pytest

from tidemark import schemas
from tidemark.operators.fields import CLIENTS
from tidemark.plans.planning import client_index
from tidemark.sources import read_landed_pages, read_target, read_views
from tidemark.sources.pages import IncompletePages


def test_pages_become_a_snapshot_in_view_order(spark, scratch_dir):
    # Made up for the test: three pages of a client view, the last one short.
    def rec(i, key, name):
        return {"id": f"rec{i:03d}", "createdTime": "2024-01-02T03:04:05.000Z",
                "fields": {"Name": name, "client_id": key, "Is Active?": i % 2 == 0,
                           "notes": "by hand" if i == 0 else None}}

    pages = [
        {"page": 0, "records": [rec(0, "7", "Acme"), rec(1, "8", None)]},
        {"page": 1, "records": [rec(2, "7", "Acme again"), rec(3, "9 ", "Birch")]},
        {"page": 2, "records": [rec(4, "10", "Cedar")]},
    ]
    with open(f"{scratch_dir}/pages.json", "w") as fh:
        for p in reversed(pages):  # file order does not decide view order
            fh.write(json.dumps(p) + "\n")
    snap = read_landed_pages(spark, f"{scratch_dir}/pages.json", CLIENTS,
                             schemas.TARGET_CLIENTS, {"notes": "notes"})
    assert snap.columns == schemas.TARGET_CLIENTS.fieldNames()
    rows = sorted(snap.collect(), key=lambda r: r["seq"])
    assert [r["record_id"] for r in rows] == ["rec000", "rec001", "rec002", "rec003", "rec004"]
    assert [r["seq"] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0]["notes"] == "by hand" and rows[1]["name"] is None
    assert rows[3]["client_id"] == "9 " and all(r["in_view"] for r in rows)
    index = {r["key"]: r["record_id"] for r in client_index(snap).collect()}
    assert index["7"] == "rec002"  # the later record of a shared key is current


@pytest.mark.parametrize("numbers", [[0, 2], [0, 1, 1], [2, 3], [0, None]])
def test_missing_and_repeated_pages_are_errors(spark, scratch_dir, numbers):
    # Made up for the test: pages of one record each.
    record = {"id": "rec1", "createdTime": "2024-01-02T03:04:05.000Z", "fields": {"client_id": "7"}}
    with open(f"{scratch_dir}/pages.json", "w") as fh:
        for n in numbers:
            fh.write(json.dumps({"page": n, "records": [record]}) + "\n")
    with pytest.raises(IncompletePages):
        read_landed_pages(spark, f"{scratch_dir}/pages.json", CLIENTS, schemas.TARGET_CLIENTS)


def test_cut_page_is_an_error(spark, scratch_dir):
    # Made up for the test: the second page is deliberately cut short.
    with open(f"{scratch_dir}/pages.json", "w") as fh:
        fh.write('{"page": 0, "records": []}\n{"page": 1, "records": [{"id": "rec')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILFAST"):
        read_landed_pages(spark, f"{scratch_dir}/pages.json", CLIENTS, schemas.TARGET_CLIENTS).collect()


def test_views_are_read_page_by_page_in_view_order(spark):
    # Made up for the test: a store with two views, whose pages hold up to three records.
    def fetch(table, view, cursor):
        n, first = {"Clients": 7, "Empty": 0}[table], int(cursor or 0)
        records = [
            {"id": f"rec{i}", "createdTime": "2024-01-02T03:04:05.000Z", "fields": {"Name": f"{view} {i}", "client_id": str(i % 5), "Is Active?": True}}
            for i in range(first, min(first + 3, n))
        ]
        return {"records": records} | ({"offset": str(first + 3)} if first + 3 < n else {})

    snap = read_target(spark, fetch, "Clients", "Grid view", CLIENTS, schemas.TARGET_CLIENTS)
    assert snap.columns == schemas.TARGET_CLIENTS.fieldNames()
    rows = sorted(snap.collect(), key=lambda r: r["seq"])
    assert [(r["seq"], r["record_id"], r["name"]) for r in rows] == [(i + 1, f"rec{i}", f"Grid view {i}") for i in range(7)]
    assert {r["key"]: r["record_id"] for r in client_index(snap).collect()}["1"] == "rec6"
    both = read_views(spark, fetch, [("Clients", "a"), ("Empty", "b"), ("Clients", "c")])
    assert both.rdd.getNumPartitions() == 3 and both.groupBy("view").count().count() == 2


def test_a_view_that_repeats_a_page_is_an_error(spark):
    with pytest.raises(Exception, match="that page again"):
        read_views(spark, lambda table, view, cursor: {"records": [], "offset": "x"}, [("t", "v")]).collect()
