"""Delivery figures and rule-based findings per active sprint.

These turn the sprint and member figures into the numbers a report
states: delivery against commitment, top workloads, display bands,
capacity verdicts, key observations and the week of the sprint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary
from sprintscope.functions import rules as R
from sprintscope.functions.text import display_name
from sprintscope.operators.latest import current_issues
from sprintscope.operators.sprints import as_of_literal
from sprintscope.plans.teams import MEMBER_KEYS, member_figures, member_level, sprint_figures


def delivery_summary(snapshots: DataFrame, plan: DataFrame, as_of=None,
                     v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Committed against completed points, throughput, points added mid-sprint, bugs per story."""
    return delivery_figures(current_issues(snapshots, plan, as_of, v=v), v)


def delivery_figures(base: DataFrame, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Delivery per sprint over a base of current issues."""
    sp = F.col("story_points")
    agg = base.groupBy("sprint_name").agg(
        F.coalesce(F.sum(sp), F.lit(0.0)).alias("committed_points"),
        F.coalesce(F.sum(F.when(R.is_done(v), sp)), F.lit(0.0)).alias("completed_points"),
        F.count_if(R.is_done(v)).alias("completed_issues"),
        F.coalesce(F.sum(F.when(R.is_scope_creep(v), sp)), F.lit(0.0)).alias("added_points"),
        F.count_if(F.col("issue_type") == F.lit(v.bug_type)).alias("_bugs"),
        F.count_if(F.col("issue_type") == F.lit(v.story_type)).alias("_stories"),
    )
    return agg.select(
        "sprint_name", "committed_points", "completed_points",
        R.point_completion_rate("completed_points", "committed_points").alias("completion_ratio"),
        "completed_issues", "added_points",
        F.round(F.when(F.col("_stories") > 0, F.col("_bugs") / F.col("_stories")), 2).alias("bugs_per_story"),
    )


def top_workloads(members: DataFrame, k: int = 3) -> DataFrame:
    """Members with the most assigned points per sprint, ranks 1..k without gaps."""
    w = Window.partitionBy("sprint_name").orderBy(
        F.col("assigned_points").desc(), F.col("assignee").asc_nulls_last(),
        F.col("email").asc_nulls_last(), F.col("manager").asc_nulls_last(),
    )
    return (
        members.filter(F.col("assigned_points").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("sprint_name", "rank", "assignee", "email", "manager", "assigned_points")
    )


def top_workloads_query(snapshots: DataFrame, plan: DataFrame, as_of=None, k: int = 3) -> DataFrame:
    return top_workloads(member_figures(current_issues(snapshots, plan, as_of)), k)


def completion_bands(snapshots: DataFrame, plan: DataFrame, as_of=None,
                     v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Completion band by rate, capped utilisation bar and the widest capped member bar.

    The member bar is an extra aggregate of the sprint roll-up over member rows,
    so the base is computed once.
    """
    a, c = F.col("assigned_points"), F.col("individual_capacity")
    member_bar = F.when((c > 0) & a.isNotNull(), F.least(a / c * F.lit(100.0), F.lit(100.0)))
    teams = sprint_figures(current_issues(snapshots, plan, as_of, v=v), plan, v,
                           extra=[F.max(member_bar).alias("member_bar_max")])
    return teams.select(
        "sprint_name",
        R.completion_band("team_completion_rate", v).alias("completion_band"),
        R.progress_width("team_capacity_utilization").alias("utilization_bar"),
        "member_bar_max",
    )


def verdict_columns(points: str, capacity: str, v: Vocabulary = DEFAULT_VOCABULARY):
    verdict, amount = R.capacity_verdict(points, capacity, v)
    a, c = F.col(points), F.col(capacity)
    pct = F.when(c > 0, F.round(a / c * F.lit(100.0), 1))
    return verdict, amount, pct


def capacity_verdicts(snapshots: DataFrame, plan: DataFrame, as_of=None,
                      v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Overallocated by N points, under-used by N points, or balanced; utilisation to 0.1."""
    teams = sprint_figures(current_issues(snapshots, plan, as_of, v=v), plan, v)
    verdict, amount, pct = verdict_columns("assigned_points", "team_capacity", v)
    return teams.select(
        "sprint_name", verdict.alias("verdict"), amount.alias("verdict_points"), pct.alias("utilization_pct")
    )


def findings_from_members(level: DataFrame, capacity: DataFrame, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Findings per sprint from member-level rows and per-sprint team capacity.

    Members are judged row by row and teams by the sums over their members, so
    no task holds a whole sprint.
    """
    def finding(cond, kind, member=None, pct=None):
        return F.when(cond, F.struct(F.lit(kind).alias("kind"), F.lit(member).cast("string").alias("member"),
                                     F.lit(pct).cast("double").alias("percent_of_capacity")))

    def told(rows, *findings):
        return rows.select("sprint_name", F.explode(F.array_compact(F.array(*findings))).alias("f")).select("sprint_name", "f.*")

    points, capacity_points = F.col("_team_points"), F.col("team_capacity")
    teams = level.groupBy("sprint_name").agg(F.sum("assigned_points").alias("_team_points")).join(
        capacity.select("sprint_name", "team_capacity"), "sprint_name")
    of_teams = told(
        teams,
        finding(points > capacity_points, "team_overallocated"),
        finding(points < capacity_points * F.lit(v.observation_team_unused), "team_unused_capacity"))
    own, limit = F.col("assigned_points"), F.col("individual_capacity")
    of_members = told(
        level,
        finding(own > limit * F.lit(v.observation_member_over), "member_overallocated", display_name("assignee"),
                F.when(limit != 0, F.round(own / limit * F.lit(100.0), 1))))
    return of_teams.unionByName(of_members)


def sprint_capacity(plan: DataFrame) -> DataFrame:
    return plan.groupBy(F.col("current_sprint").alias("sprint_name")).agg(
        F.sum("total_capacity_story_points").alias("team_capacity"))


def key_observations(snapshots: DataFrame, plan: DataFrame, as_of=None,
                     v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Team and member findings per sprint, from one pass over the member-level rows."""
    level = member_level(current_issues(snapshots, plan, as_of, v=v), MEMBER_KEYS, v)
    return findings_from_members(level, sprint_capacity(plan), v)


def sprint_week(snapshots: DataFrame, plan: DataFrame, as_of=None,
                v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Week of each active sprint holding the report date (null before the start)."""
    teams = sprint_figures(current_issues(snapshots, plan, as_of, v=v), plan, v)
    return teams.select("sprint_name", R.sprint_week("sprint_start_date", as_of_literal(as_of)).alias("sprint_week"))
