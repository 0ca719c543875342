"""Builders of small input tables for tests (all names and addresses are made up)."""

from __future__ import annotations

import datetime as _dt

from sprintscope.schemas import PLAN_SCHEMA, SNAPSHOT_SCHEMA


def ts(text: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(text)


def snapshots(spark, rows: list[dict]):
    names = SNAPSHOT_SCHEMA.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, SNAPSHOT_SCHEMA)


def plan(spark, rows: list[tuple]):
    """Rows of (employee_id, current_sprint, manager, capacity)."""
    data = [(e, s, m, c, None, None, None) for e, s, m, c in rows]
    return spark.createDataFrame(data, PLAN_SCHEMA)
