"""Weekly figures and closed sprints: worked by hand, and against plain Python
on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest

from sprintscope.operators.latest import CURRENT_ISSUE_TIES, full_tie_order
from sprintscope.plans.progress import sprint_closeout_run, weekly_progress_run
from sprintscope.schemas import SNAPSHOT_COLUMNS
from sprintscope.sources.tables import read_inputs
from tests.conftest import data_dir
from tests.rows import plan, snapshots, ts

AS_OF = "2025-02-05 00:00:00"
DONE = ("Done", "APPROVE DEFINITION OF DONE")
FIGURES = ("committed", "added", "removed", "completed", "unfinished", "carried_over")


def path():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


def order(row, columns):
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in columns)


def issue(key, at, points, status="Open", sprint="S1", start="2025-01-06", end="2025-01-17", **more):
    return dict(issue_key=key, sprint_name=sprint, sprint_start_date=ts(start), sprint_end_date=ts(end), backlog="N",
                execution_timestamp=ts(at), story_points=points, status=status, assignee="Ann", employee_id="u1", **more)


@pytest.fixture
def history(spark):
    """One sprint of eleven days and a later one; all rows are made up."""
    return [
        issue("A-1", "2025-01-05", 3.0), issue("A-1", "2025-01-12", 5.0, "Done"),
        issue("A-2", "2025-01-06", 2.0), issue("A-2", "2025-01-13", 2.0) | {"backlog": "Y"},
        issue("A-3", "2025-01-13", 8.0), issue("A-3", "2025-01-18", 8.0, "Done"),
        issue("A-3", "2025-01-20", 8.0, sprint="S2", start="2025-01-20", end="2025-03-01"),
    ]


def test_weeks_by_hand(spark, history):
    people, table = plan(spark, [(" U1", "S1", "M", 10.0), ("U1", "S1", "M", 4.0), ("U1", "S2", "M", 9.0)]), path()
    found = weekly_progress_run(snapshots(spark, history), people, table, AS_OF).orderBy("sprint_name", "week").collect()
    short = [(r.sprint_name, r.week, r.week_end, r.team_capacity, r.assigned_points, r.completed_points, r.total_issues_count, r.completed_issues_count) for r in found]
    # Week 2 is cut short by the sprint's end, and A-3 is not done before it.
    # A-2 keeps its last row as sprint work.
    assert short == [
        ("S1", 1, ts("2025-01-13"), 14.0, 7.0, 5.0, 2, 1),
        ("S1", 2, ts("2025-01-17"), 14.0, 15.0, 5.0, 3, 1),
        ("S2", 1, ts("2025-01-27"), 9.0, 8.0, 0.0, 1, 0),
        ("S2", 2, ts("2025-02-03"), 9.0, 8.0, 0.0, 1, 0),
    ]
    assert (found[1].team_completion_rate, found[1].team_capacity_utilization, found[1].team_allocation_status) == (6.67, 107.14, "OVERALLOCATED")
    # A late row corrects its week and those after it; nothing appears twice.
    late = [*reversed(history), issue("A-4", "2025-01-10", 1.0)]
    again = weekly_progress_run(snapshots(spark, late), people, table, AS_OF).orderBy("sprint_name", "week").collect()
    assert [r.total_issues_count for r in again] == [3, 4, 1, 1]
    # A sprint whose extracts are gone keeps its weeks.
    last = weekly_progress_run(snapshots(spark, history[-1:]), people, table, AS_OF)
    assert sorted(last.collect()) == sorted(again)


def test_closed_sprint_by_hand(spark, history):
    table = path()
    (row,) = sprint_closeout_run(snapshots(spark, history), table, AS_OF).collect()
    got = {f: (row[f"{f}_issues"], row[f"{f}_points"]) for f in FIGURES}
    assert got == {"committed": (2, 5.0), "added": (1, 8.0), "removed": (1, 2.0), "completed": (1, 5.0), "unfinished": (1, 8.0), "carried_over": (1, 8.0)}
    behind = {r.issue_key: [f for f in FIGURES if r[f]] for r in spark.read.parquet(f"{table}/version=*").collect()}
    assert behind == {"A-1": ["committed", "completed"], "A-2": ["committed", "removed"], "A-3": ["added", "unfinished", "carried_over"]}


@pytest.fixture(scope="module")
def tables(spark):
    inputs = read_inputs(spark, data_dir("odd"))
    rows = inputs["snapshots"].collect()
    spans = {}
    for r in rows:
        s, e = spans.get(r.sprint_name, (None, None))
        spans[r.sprint_name] = (min(filter(None, (s, r.sprint_start_date)), default=None), max(filter(None, (e, r.sprint_end_date)), default=None))
    return inputs, rows, {k: v for k, v in spans.items() if k is not None and None not in v}


def newest(rows, columns):
    return max(rows, key=lambda r: order(r, columns))


def test_weeks_match_plain_python(spark, tables):
    inputs, rows, spans = tables
    people = {(r.employee_id.upper().strip(), r.current_sprint) for r in inputs["plan"].collect() if r.employee_id and r.current_sprint}
    issues = defaultdict(list)
    for r in rows:
        if r.sprint_name in spans and r.backlog == "N" and r.employee_id and (r.employee_id.upper().strip(), r.sprint_name) in people:
            issues[r.sprint_name, r.issue_key].append(r)
    expected = defaultdict(list)
    for (sprint, _), versions in issues.items():
        start, end = spans[sprint]
        week = 1
        while start + dt.timedelta(7 * (week - 1)) < end and (week_end := min(start + dt.timedelta(7 * week), end)) <= ts(AS_OF):
            before = [r for r in versions if r.execution_timestamp < week_end]
            if before:
                expected[sprint, week, week_end].append(newest(before, ("execution_timestamp", *CURRENT_ISSUE_TIES)))
            week += 1
    found = weekly_progress_run(inputs["snapshots"], inputs["plan"], path(), AS_OF).collect()
    assert len(found) == len(expected) > 10
    for r in found:
        picked = expected[r.sprint_name, r.week, r.week_end]
        points = [p.story_points or 0 for p in picked if p.status in DONE]
        assert (r.total_issues_count, r.completed_issues_count) == (len(picked), len(points))
        assert r.completed_points == pytest.approx(sum(points)) and (r.assigned_points or 0) == pytest.approx(sum(p.story_points or 0 for p in picked))


def test_closed_sprints_match_plain_python(spark, tables):
    inputs, rows, spans = tables
    columns = full_tie_order(list(SNAPSHOT_COLUMNS), ("issue_key", "sprint_name"))
    issues, starts = defaultdict(list), defaultdict(list)
    for r in rows:
        if r.sprint_name in spans:
            issues[r.sprint_name, r.issue_key].append(r)
            if r.backlog == "N":
                starts[r.issue_key].append(spans[r.sprint_name][0])
    expected = {s: {f: [0, 0.0] for f in FIGURES} for s, (_, end) in spans.items() if end <= ts(AS_OF)}
    for (sprint, key), versions in issues.items():
        if sprint not in expected:
            continue
        start, end = spans[sprint]
        first, last = ([r for r in versions if r.execution_timestamp <= t] for t in (start, end))
        first, last = (newest(x, columns) if x else None for x in (first, last))
        was, is_in = (x is not None and x.backlog == "N" for x in (first, last))
        done = is_in and last.status in DONE
        hit = dict(committed=was, added=is_in and not was, removed=was and not is_in, completed=done, unfinished=is_in and not done,
                   carried_over=is_in and not done and any(s > start for s in starts[key]))
        for figure, yes in hit.items():
            if yes:
                expected[sprint][figure][0] += 1
                expected[sprint][figure][1] += ((first if figure in ("committed", "removed") else last).story_points or 0)
    found = sprint_closeout_run(inputs["snapshots"], path(), AS_OF).collect()
    assert {r.sprint_name for r in found} == set(expected) and len(found) == len(expected) > 3
    for r in found:
        assert (r.sprint_start_date, r.sprint_end_date) == spans[r.sprint_name]
        assert r.committed_issues + r.added_issues - r.removed_issues == r.completed_issues + r.unfinished_issues
        for figure in FIGURES:
            assert [r[f"{figure}_issues"], r[f"{figure}_points"]] == pytest.approx(expected[r.sprint_name][figure]), (r.sprint_name, figure)
