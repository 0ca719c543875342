"""The newest-row pick equals a brute-force pick over generated rows with many
ties and nulls (the rows are made up for the test)."""

from __future__ import annotations

import datetime as _dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sprintscope.operators.latest import LATEST_COLUMNS, full_tie_order, latest_snapshot
from sprintscope.schemas import SNAPSHOT_COLUMNS
from tests.rows import snapshots

T0 = _dt.datetime(2025, 1, 1)

row = st.fixed_dictionaries({
    "issue_key": st.sampled_from(["P-1", "P-2"]),
    "sprint_name": st.sampled_from(["S1", "S2", None]),
    "execution_timestamp": st.sampled_from([T0, T0 + _dt.timedelta(days=1)]),
    "project": st.just("P"),
    "story_points": st.sampled_from([None, 1.0, 3.0]),
    "status": st.sampled_from([None, "Done", "Open", "done"]),
    "employee_id": st.sampled_from(["U1", " u1", None]),
    "assignee": st.sampled_from(["Ann", "Bo", None, ""]),
    "priority": st.sampled_from(["High", None]),
    "summary": st.sampled_from(["a", "b", None]),
})


def desc_nulls_last_key(r, order):
    return tuple((r.get(c) is not None, r.get(c) if r.get(c) is not None else 0) for c in order)


def brute_force(rows):
    order = full_tie_order(list(SNAPSHOT_COLUMNS), ("issue_key", "sprint_name"))
    groups = {}
    for r in rows:
        groups.setdefault((r["issue_key"], r["sprint_name"]), []).append(r)
    out = []
    for members in groups.values():
        best = max(members, key=lambda r: desc_nulls_last_key(r, order))
        out.append(tuple(best.get(c) for c in LATEST_COLUMNS))
    return sorted(out, key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_latest_pick_matches_brute_force(spark, rows):
    df = latest_snapshot(snapshots(spark, rows)).select(*LATEST_COLUMNS)
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == brute_force(rows)
