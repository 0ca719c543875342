"""Row order, partitioning and repeated snapshot rows change no figure;
member points add up to the sprint's; the nested query's options."""

from __future__ import annotations

from pyspark.sql import functions as F

from sprintscope.operators.filters import order_report
from sprintscope.operators.sprints import active_sprints
from sprintscope.plans.members import manager_sprint_nested
from sprintscope.plans.teams import member_sprint_metrics, sprint_metrics
from sprintscope.sources.tables import read_inputs
from tests.conftest import data_dir
from tests.oracle import norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_order_partitioning_and_repeats_change_nothing(spark):
    t = read_inputs(spark, data_dir("odd"))
    s, p = t["snapshots"], t["plan"]
    expected = rows(sprint_metrics(s, p))
    shuffled = s.unionByName(s.sample(fraction=0.3, seed=7)).repartition(5, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert rows(sprint_metrics(shuffled, p)) == expected
    assert rows(sprint_metrics(s.coalesce(1), p.repartition(3))) == expected


def test_member_points_add_up(spark):
    t = read_inputs(spark, data_dir("sf0.01"))
    s, p = t["snapshots"], t["plan"]
    team = {r.sprint_name: (r.assigned_points, r.total_issues_count) for r in sprint_metrics(s, p).collect()}
    per = member_sprint_metrics(s, p).groupBy("sprint_name").agg(
        F.sum("assigned_points").alias("pts"), F.sum("total_issues_count").alias("n")).collect()
    for r in per:
        pts, n = team[r.sprint_name]
        assert abs((r.pts or 0) - (pts or 0)) < 1e-6 and r.n == n


def test_nested_options(spark):
    t = read_inputs(spark, data_dir("sf0.01"))
    s, p = t["snapshots"], t["plan"]
    names = active_sprints(s)
    default = {(r.manager_name, r.sprint_name): r for r in manager_sprint_nested(s, p, names).collect()}
    plan_cap = {(r.manager_name, r.sprint_name): r for r in
                manager_sprint_nested(s, p, names, capacity="plan").collect()}
    per_sprint = {(r.manager_name, r.sprint_name): r for r in
                  manager_sprint_nested(s, p, names, members_per_sprint=True).collect()}
    assert set(default) == set(plan_cap) == set(per_sprint)
    sums = {(r.manager, r.current_sprint): r.total for r in p.groupBy("manager", "current_sprint").agg(
        F.sum("total_capacity_story_points").alias("total")).collect()}
    for key, r in plan_cap.items():
        assert r.team_capacity == sums.get(key)
        assert r.assigned_points == default[key].assigned_points
    for key, r in per_sprint.items():
        total = sum(m.assigned_points or 0 for m in r.team_members_performance)
        assert abs(total - (r.assigned_points or 0)) < 1e-6


def test_order_report_is_total(spark):
    t = read_inputs(spark, data_dir("sf0.01"))
    df = member_sprint_metrics(t["snapshots"], t["plan"])
    a = [tuple(r) for r in order_report(df, "sprint_assignee").collect()]
    b = [tuple(r) for r in order_report(df.repartition(4), "sprint_assignee").collect()]
    assert a == b
    rates = [r.completion_rate for r in order_report(df, "rate").collect()]
    assert rates == sorted(rates, reverse=True)
