"""A worked example small enough to check by hand.

Report instant 2025-02-05 00:00 UTC.  Sprint A runs 2025-01-20 09:00 to
2025-02-10 09:00; sprint OLD 2025-01-06 09:00 to 2025-01-27 09:00.  The
rows exercise a superseded row, id normalisation, the scope-creep
boundary (143 and 144 hours), a later backlog row, a null priority and
type, a manager mismatch, a person missing from the plan and a closed
sprint.
"""

from __future__ import annotations

import datetime as _dt

import pytest

from sprintscope.operators.latest import current_issues
from sprintscope.plans import members as M
from sprintscope.plans import teams as T
from tests.rows import plan, snapshots

A_START = _dt.datetime(2025, 1, 20, 9)
A_END = _dt.datetime(2025, 2, 10, 9)
OLD_START = _dt.datetime(2025, 1, 6, 9)
OLD_END = _dt.datetime(2025, 1, 27, 9)

# (issue, sprint, extract day, id, assignee, manager, points, status, priority, type, backlog, created hours)
CASE = [
    ("I1", "A", 21, "U1", "Ann", "MgrX", 5.0, "Open", "High", "Story", "N", 0),
    ("I1", "A", 25, " u1 ", "Ann", "MgrX", 5.0, "Done", "High", "Story", "N", 0),
    ("I2", "A", 27, "U1", "Ann", "MgrX", 5.0, "Done", "Medium", "Task", "N", 143),
    ("I3", "A", 27, "U2", "Bo", "MgrX", 3.0, "Hold", "Lowest", "Bug", "N", 144),
    ("I3", "A", 28, "U2", "Bo", "MgrX", 3.0, "Hold", "Lowest", "Bug", "Y", 144),
    ("I4", "A", 22, "U3", "Cy", "MgrY", 8.0, "APPROVE DEFINITION OF DONE", None, "Epic", "N", -24),
    ("I5", "A", 22, "U3", "Cy", "MgrX", None, "Open", "Very High", None, "N", 0),
    ("I6", "A", 22, "U9", "Di", "MgrY", 2.0, "Done", "Low", "Task", "N", 0),
    ("I7", "OLD", 8, "U1", "Ann", "MgrX", 13.0, "Done", "High", "Story", "N", 0),
]
PLAN = [("U1", "A", "MgrX", 10.0), ("U1", "A", "MgrX", 8.0), ("U2", "A", "MgrX", 10.0),
        ("U3", "A", "MgrY", 4.0), ("U4", "A", "MgrY", 6.0), ("U1", "OLD", "MgrX", 10.0)]


@pytest.fixture(scope="module")
def tables(spark):
    rows = []
    for issue, sprint, day, eid, who, mgr, pts, status, prio, kind, backlog, hours in CASE:
        start, end = (A_START, A_END) if sprint == "A" else (OLD_START, OLD_END)
        rows.append(dict(
            project="PRJ", issue_key=issue, sprint_name=sprint, execution_timestamp=_dt.datetime(2025, 1, day),
            employee_id=eid, assignee=who, email=f"{who.lower()}@example.com", manager=mgr, story_points=pts,
            status=status, priority=prio, issue_type=kind, backlog=backlog,
            created=start + _dt.timedelta(hours=hours), sprint_start_date=start, sprint_end_date=end,
        ))
    return snapshots(spark, rows), plan(spark, PLAN)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_sprint_figures(tables):
    s, p = tables
    rows = by(T.sprint_metrics(s, p), "sprint_name")
    assert set(rows) == {"A"}
    a = rows["A"]
    assert (a.team_capacity, a.assigned_points, a.team_members_count, a.total_issues_count) == (38, 21, 3, 5)
    assert (a.completed_issues_count, a.team_completion_rate, a.team_capacity_utilization) == (3, 14.29, 55.26)
    assert (a.team_allocation_status, a.unused_capacity, a.scope_creep) == ("UNDERALLOCATED", 17, 1)
    assert (a.high_priority_count, a.medium_priority_count, a.low_priority_count) == (2, 1, 1)
    assert (a.stories_count, a.tasks_count, a.bugs_count, a.others_count) == (1, 1, 1, 1)
    points = by(T.sprint_metrics(s, p, rate_basis="points"), "sprint_name")
    assert points["A"].team_completion_rate == 85.71


def test_manager_figures(tables):
    s, p = tables
    rows = by(T.manager_metrics(s, p), "manager")
    x, y = rows["MgrX"], rows["MgrY"]
    assert (x.team_capacity, x.assigned_points, x.team_members_count, x.total_issues_count) == (28, 13, 2, 3)
    assert (x.completed_issues_count, x.team_completion_rate, x.team_capacity_utilization) == (2, 15.38, 46.43)
    assert (x.team_allocation_status, x.unused_capacity) == ("UNDERALLOCATED", 15)
    assert (y.team_capacity, y.assigned_points, y.team_completion_rate, y.team_capacity_utilization) == (10, 8, 12.5, 80)
    assert (y.team_allocation_status, y.unused_capacity) == ("UNDERALLOCATED", 0)


def test_manager_sprint_figures_and_roster(tables):
    s, p = tables
    rows = by(M.manager_sprint_metrics(s, p), "manager_name", "sprint_name")
    x, y = rows[("MgrX", "A")], rows[("MgrY", "A")]
    assert (x.team_capacity, x.assigned_points, x.team_efficiency, x.team_allocation_status) == (
        28, 13, 15.38, "UNDERALLOCATED")
    assert (y.team_allocation_status, y.unused_capacity) == ("BALANCED", 0)
    assert x.overallocated_individuals["count"] == 0 and x.overallocated_individuals["names"] == []
    assert y.overallocated_individuals["count"] == 1 and y.overallocated_individuals["names"] == ["Cy"]


def test_member_scorecards(tables):
    s, p = tables
    rows = by(T.member_sprint_metrics(s, p), "assignee", "manager")
    got = {k: (r.individual_capacity, r.assigned_points, r.total_issues_count, r.completed_issues_count,
               r.completion_rate) for k, r in rows.items()}
    assert got == {
        ("Ann", "MgrX"): (10, 10, 2, 2, 20),
        ("Bo", "MgrX"): (10, 3, 1, 0, 0),
        ("Cy", "MgrY"): (4, 8, 1, 1, 12.5),
        ("Cy", "MgrX"): (4, None, 1, 0, 0),
    }


def test_leaderboard_counts_distinct_versions(tables):
    s, p = tables
    rows = by(M.member_leaderboard(s, p), "assignee")
    got = {k: (r.capacity, r.story_points, r.completed_story_points, r.completion_rate) for k, r in rows.items()}
    assert got == {"Ann": (10, 20, 10, 50), "Bo": (10, 3, 0, 0), "Cy": (4, 8, 8, 100)}


def test_nested_named_sprints(tables):
    s, p = tables
    rows = by(M.manager_sprint_nested(s, p, ["A"]), "manager_name", "sprint_name")
    x, y = rows[("MgrX", "A")], rows[("MgrY", "A")]
    assert (x.team_capacity, x.assigned_points, x.team_members_count, x.total_issues_count) == (18, 33, 2, 3)
    assert (x.completed_issues_count, x.team_efficiency, x.team_capacity_utilization) == (4, 60.61, 183.33)
    assert x.team_allocation_status == "OVERALLOCATED"
    assert (y.team_capacity, y.assigned_points, y.total_issues_count, y.completed_issues_count) == (4, 8, 2, 1)
    assert (y.team_efficiency, y.team_capacity_utilization, y.team_allocation_status) == (100, 200, "OVERALLOCATED")
    names = [m.individual_name for m in x.team_members_performance]
    rates = [m.rate_of_completion for m in x.team_members_performance]
    assert rates == sorted(rates, reverse=True) and set(names) == {"Ann", "Bo"}


def test_base_picks_after_filtering(tables):
    s, p = tables
    rows = by(current_issues(s, p), "issue_key")
    # I3's newest row is backlog, so the older sprint-work row counts.
    assert rows["I3"].execution_timestamp == _dt.datetime(2025, 1, 27)
    # I1's newest row has a padded, lower-case id that still pairs.
    assert rows["I1"].status == "Done" and rows["I1"].member_capacity == 10
    assert "I6" not in rows and "I7" not in rows
