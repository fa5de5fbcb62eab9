"""Deliveries of time entries merged in any order, and the totals that follow from them. All rows are made up."""

import datetime as dt
import itertools

import pytest

from tests.tables import UTC, entry
from tidemark import schemas
from tidemark.operators.deliveries import merge_delivery
from tidemark.operators.rollup import round_totals, sum_by_project
from tidemark.plans.history import ENTRY_COLUMNS, TotalsStore, current_totals, merge_entries
from tidemark.sinks.keyed import KeyedTable


def version(id, project_id, hours, day, hour=12, cost=10.0, notes=None):
    row = entry(id, project_id, hours, cost, 20.0)
    return row | {"updated_at": dt.datetime(2024, 5, day, hour, tzinfo=UTC), "notes": notes}


def frame(spark, rows):
    names = schemas.TIME_ENTRIES.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.TIME_ENTRIES)


PARTS = [
    [version(1, 7, 1.0, 1, notes="first"), version(2, 7, 2.0, 1), version(2, 7, 2.0, 1), version(3, None, 1.0, 2)],
    [version(1, 8, 4.0, 3, notes=None), version(2, 7, 5.0, 2), version(4, 9, 1.0, 2)],
    [version(1, 7, 3.0, 2, notes="between"), version(2, 7, None, 4), version(3, None, 1.0, 2), version(5, 8, -0.5, 1)],
]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_deliveries_in_any_order_give_the_same_table(spark, scratch_dir, order):
    table = KeyedTable(spark, f"{scratch_dir}/entries", "id", schemas.TIME_ENTRIES)
    for i in order:
        merge_delivery(table, frame(spark, PARTS[i]))
    newest = [PARTS[1][0], PARTS[2][1], PARTS[0][3], PARTS[1][2], PARTS[2][3]]
    expected = rows_of(frame(spark, newest))
    assert rows_of(table.read()) == expected
    assert merge_delivery(table, frame(spark, PARTS[0] + PARTS[2])).isEmpty()
    table.compact()
    assert rows_of(table.read()) == expected


def test_an_empty_table_has_no_rows(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/entries", "id", schemas.TIME_ENTRIES)
    assert table.is_empty() and table.read().isEmpty()
    merge_delivery(table, frame(spark, []))
    assert table.read().isEmpty() and merge_delivery(table, frame(spark, PARTS[0])).count() == 3


def test_totals_follow_corrections_moves_and_late_versions(spark, scratch_dir):
    store = TotalsStore(spark, scratch_dir)
    day = dt.date(2024, 5, 1)
    first = merge_entries(store, frame(spark, PARTS[0] + PARTS[1]), "a")
    # Entry 1 leaves project 7 for project 8 on the third, entry 2 is corrected on the second.
    assert rows_of(first) == [
        (7, day, 30.0, 60.0, 2),
        (7, day.replace(day=2), 60.0, 120.0, 1),
        (7, day.replace(day=3), 50.0, 100.0, 1),
        (8, day.replace(day=3), 40.0, 80.0, 1),
        (9, day.replace(day=2), 10.0, 20.0, 1),
    ]
    # The version of entry 1 from the second comes too late; the one of entry 2 has no hours.
    second = merge_entries(store, frame(spark, PARTS[2]), "b")
    assert rows_of(second) == [(7, day.replace(day=4), None, None, 1), (8, day, 35.0, 70.0, 1)]
    assert rows_of(merge_entries(store, frame(spark, PARTS[2]), "b")) == rows_of(second)
    assert merge_entries(store, frame(spark, PARTS[0] + PARTS[1] + PARTS[2]), "c").isEmpty()
    now = store.entries.read()
    assert now.columns == ENTRY_COLUMNS
    assert rows_of(current_totals(store)) == rows_of(round_totals(sum_by_project(now)))


def test_a_late_version_is_never_taken_off(spark, scratch_dir):
    store = TotalsStore(spark, scratch_dir)
    merge_entries(store, frame(spark, [version(1, 7, 1.0, 10)]), "a")
    merge_entries(store, frame(spark, [version(1, 9, 5.0, 8), version(1, 8, 2.0, 12)]), "b")
    assert rows_of(current_totals(store)) == [(7, None, None), (8, 20.0, 40.0)]


def test_a_merge_that_stopped_is_finished_without_counting_twice(spark, scratch_dir, monkeypatch):
    store = TotalsStore(spark, scratch_dir)
    merge_entries(store, frame(spark, PARTS[0]), "a")
    write = KeyedTable.write

    def stop(self, rows, name=None):
        if "/entries" in self._path:
            raise ConnectionError("stopped")
        return write(self, rows, name)

    monkeypatch.setattr(KeyedTable, "write", stop)
    with pytest.raises(ConnectionError):
        merge_entries(store, frame(spark, PARTS[1]), "b")
    monkeypatch.undo()
    merge_entries(store, frame(spark, PARTS[1]), "b")
    assert rows_of(current_totals(store)) == [(7, 50.0, 100.0), (8, 40.0, 80.0), (9, 10.0, 20.0)]
