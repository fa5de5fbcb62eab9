"""Small hand-written tables in the stored layout, for edge-case tests."""

from __future__ import annotations

import datetime as dt

from tidemark import schemas

UTC = dt.timezone.utc


def ts(day: int | None, month: int = 1, year: int = 2020):
    return None if day is None else dt.datetime(year, month, day, tzinfo=UTC)


def _rows(schema, rows: list[dict]) -> list[tuple]:
    names = schema.fieldNames()
    return [tuple(r.get(n) for n in names) for r in rows]


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Write each named table as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(_rows(schema, rows), schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def client(id, name, active=True):
    return {"id": id, "name": name, "is_active": active, "currency": "EUR",
            "created_at": ts(1), "updated_at": ts(2)}


def project(id, name, client_id, created, active=True):
    return {"id": id, "name": name, "client_id": client_id, "is_active": active,
            "is_billable": True, "created_at": created, "updated_at": ts(3)}


def entry(id, project_id, hours, cost, bill):
    return {"id": id, "project_id": project_id, "hours": hours, "cost_rate": cost,
            "billable_rate": bill, "user_id": 1, "task_id": 1, "spent_date": dt.date(2020, 1, 1),
            "is_billable": bill is not None, "is_locked": False,
            "created_at": ts(1), "updated_at": ts(1)}


def tclient(record_id, key, seq, in_view=True, name="stale", active=None, notes=None):
    return {"record_id": record_id, "client_id": key, "seq": seq, "in_view": in_view,
            "name": name, "is_active": active, "notes": notes, "created_time": ts(1, 1, 2019)}


def tproject(record_id, key, seq, in_view=True, notes=None, total_cost=9.99):
    return {"record_id": record_id, "project_id": key, "seq": seq, "in_view": in_view,
            "project_name": "stale", "client_link": ["recOld"], "is_active": None,
            "client_id": "x", "total_cost": total_cost, "total_billing": 1.0,
            "notes": notes, "created_time": ts(1, 1, 2019)}


def edge_case_tables(spark, folder: str) -> str:
    """Invented clients, projects and entries covering the reconcile edge cases."""
    return write_tables(
        spark,
        folder,
        client_accounts=[
            client(1, "Acme"),
            client(2, "Birch", False),      # two records in the view: the later one wins
            client(3, "Cedar"),             # new, and owns projects: links stay [null]
            client(4, "alder"),             # only a hidden record: created again
            client(5, None, None),          # the view holds '05', which is not 5
        ],
        projects=[
            project(10, "Site", 1, ts(10)),
            project(11, "App", 3, ts(9)),
            project(12, "Audit", 2, ts(8), False),   # no entries: null totals
            project(13, "Brand", 3, ts(7)),
            project(14, "Orphan", 99, ts(6)),        # unknown client: left out
            project(15, "Undated", 1, None),         # sorts first
        ],
        time_entries=[
            entry(1, 10, 2.0, 50.0, 100.0),
            entry(2, 10, 1.5, 50.0, None),        # billing skipped, cost counted
            entry(3, 11, 0.5, 2.01, 5.35),        # 1.005 and 2.675 round up
            entry(4, 13, -0.25, 0.5, 0.0),        # -0.125 rounds to -0.13
            entry(5, 14, 1.0, 10.0, 20.0),        # project with unknown client
            entry(6, 77, 1.0, 10.0, 20.0),        # unknown project
            entry(7, None, 1.0, 10.0, 20.0),      # no project
            entry(8, 15, 3.0, None, 80.0),        # null cost: total_cost null
            entry(8, 15, 3.0, None, 80.0),        # re-delivered copy counts again
        ],
        target_clients=[
            tclient("recC1", "1", 1, notes="kept by hand"),
            tclient("recC2z", "2", 2),
            tclient("recC2a", "2", 3),
            tclient("recC9", "9", 4),
            tclient("recC4", "4", 5, in_view=False),
            tclient("recC05", "05", 6),
        ],
        target_projects=[
            tproject("recP10", "10", 1, notes="kept by hand"),
            tproject("recP11", "11", 2),
            tproject("recP15", "15", 3),
            tproject("recP50", "50", 4),
        ],
    )
