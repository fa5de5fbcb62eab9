"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb

TABLES = ("client_accounts", "projects", "time_entries", "target_clients", "target_projects")
JSON_COLUMNS = {"payload", "records"}


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm_json(v):
    if isinstance(v, dict):
        return {k: _norm_json(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_norm_json(x) for x in v]
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), 6)
    return v


def norm(v, column: str = ""):
    if v is None:
        return None
    if column in JSON_COLUMNS and isinstance(v, str):
        return json.dumps(_norm_json(json.loads(v)), sort_keys=True)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), column)
    return v


def canonical(columns, rows):
    out = [tuple(norm(v, c) for v, c in zip(r, columns)) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, tables_dir: str, sql: str) -> int:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = canonical(cols, [tuple(r) for r in spark_df.collect()])
    want = canonical(cols, expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
    return len(got)
