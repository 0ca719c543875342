"""Comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from pathlib import Path

import sprintscope

TABLES = ("issue_snapshots", "capacity_plan", "routing_rules", "manager_contacts", "model_replies")
SQL_ROOT = Path(sprintscope.__file__).parent


def oracle_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(SQL_ROOT.glob("*/sql/*.sql"))}


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, int):
        return float(v)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return repr(row)


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def compare(df, folder: str, sql: str):
    """Return (ok, message) comparing row multisets and column names."""
    cols, rows = duckdb_rows(folder, sql)
    expected = sorted((tuple(norm(x) for x in r) for r in rows), key=sort_key)
    got = sorted(spark_rows(df), key=sort_key)
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    if len(got) != len(expected):
        return False, f"row count spark {len(got)} vs sql {len(expected)}"
    for a, b in zip(got, expected):
        if a != b:
            return False, f"first difference:\n spark {a}\n sql   {b}"
    return True, f"{len(got)} rows equal"
