"""Metric rules as Column builders.

Aggregates (``assigned_points`` to ``sprint_bounds``) are meant to go in one
``groupBy(keys).agg(...)`` so that every figure of a grain comes from one
pass and one shuffle.  The scalar rules keep the order of operations
``(a / b) * 100`` before rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary
from sprintscope.functions.text import whole_days


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_done(v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    return F.col("status").isin(*v.done_statuses)


def is_scope_creep(v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Created more than the grace period of whole days after the sprint began."""
    return whole_days("sprint_start_date", "created") > F.lit(v.scope_creep_grace_days)


# Aggregates -----------------------------------------------------------------

def assigned_points() -> Column:
    return F.sum("story_points").alias("assigned_points")


def team_counts() -> list[Column]:
    return [
        F.count_distinct("assignee").alias("team_members_count"),
        F.count_distinct("issue_key").alias("total_issues_count"),
    ]


def completed_issues(v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    return F.count_if(is_done(v)).alias("completed_issues_count")


def completed_points(v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Points on done rows, other rows adding 0 (null only when no row has points)."""
    return F.sum(F.when(is_done(v), F.col("story_points")).otherwise(F.lit(0.0)))


def scope_creep(v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    return F.count_if(is_scope_creep(v)).alias("scope_creep")


def priority_breakdown(v: Vocabulary = DEFAULT_VOCABULARY) -> list[Column]:
    p = F.col("priority")
    return [
        F.count_if(p.isin(*v.high_priorities)).alias("high_priority_count"),
        F.count_if(p.isin(*v.medium_priorities)).alias("medium_priority_count"),
        F.count_if(p.isin(*v.low_priorities)).alias("low_priority_count"),
    ]


def issue_type_breakdown(v: Vocabulary = DEFAULT_VOCABULARY) -> list[Column]:
    t = F.col("issue_type")
    return [
        F.count_if(t == F.lit(v.story_type)).alias("stories_count"),
        F.count_if(t == F.lit(v.task_type)).alias("tasks_count"),
        F.count_if(t == F.lit(v.bug_type)).alias("bugs_count"),
        F.count_if(~t.isin(v.story_type, v.task_type, v.bug_type)).alias("others_count"),
    ]


def mix(v: Vocabulary = DEFAULT_VOCABULARY) -> list[Column]:
    return priority_breakdown(v) + issue_type_breakdown(v)


MIX_COLUMNS = (
    "high_priority_count",
    "medium_priority_count",
    "low_priority_count",
    "stories_count",
    "tasks_count",
    "bugs_count",
    "others_count",
)


def sprint_bounds() -> list[Column]:
    return [
        F.min("sprint_start_date").alias("sprint_start_date"),
        F.max("sprint_end_date").alias("sprint_end_date"),
    ]


# Scalar rules ---------------------------------------------------------------

def guarded_percent(numerator, denominator) -> Column:
    """round(n / d * 100, 2) when d > 0, else 0; null n with positive d stays null."""
    n, d = _c(numerator), _c(denominator)
    return F.round(
        F.when(d > 0, n.cast("double") / d * F.lit(100.0)).otherwise(F.lit(0.0)), 2
    )


def issue_completion_rate(done_count, points) -> Column:
    """Done issues over assigned points, as a percentage."""
    return guarded_percent(done_count, points)


def point_completion_rate(done_points, points) -> Column:
    """Done points over assigned points, as a percentage."""
    return guarded_percent(done_points, points)


def capacity_utilization(points, capacity) -> Column:
    return guarded_percent(points, capacity)


def allocation_status(points, capacity, under: float, over: float = 1.0) -> Column:
    """OVERALLOCATED above ``over`` x capacity, UNDERALLOCATED below ``under`` x capacity."""
    p, c = _c(points), _c(capacity)
    over_limit = c if over == 1.0 else c * F.lit(over)
    return (
        F.when(p > over_limit, F.lit("OVERALLOCATED"))
        .when(p < c * F.lit(under), F.lit("UNDERALLOCATED"))
        .otherwise(F.lit("BALANCED"))
    )


def unused_capacity(points, capacity, ratio: float) -> Column:
    p, c = _c(points), _c(capacity)
    return F.when(p < c * F.lit(ratio), c - p).otherwise(F.lit(0.0))


def completion_band(rate, v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    r = _c(rate)
    return (
        F.when(r < F.lit(v.band_danger), F.lit("danger"))
        .when(r < F.lit(v.band_warning), F.lit("warning"))
        .otherwise(F.lit("success"))
    )


def progress_width(pct) -> Column:
    """Bar width capped at 100; a null figure stays null."""
    p = _c(pct)
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(F.least(p, F.lit(100.0)))


def capacity_verdict(points, capacity, v: Vocabulary = DEFAULT_VOCABULARY) -> tuple[Column, Column]:
    """(verdict, verdict_points): overallocated, underutilized below the ratio, or balanced."""
    a, c = _c(points), _c(capacity)
    verdict = (
        F.when(a > c, F.lit("overallocated"))
        .when(a < c * F.lit(v.verdict_under), F.lit("underutilized"))
        .otherwise(F.lit("balanced"))
    )
    amount = F.when(a > c, a - c).when(a < c * F.lit(v.verdict_under), c - a).otherwise(F.lit(0.0))
    return verdict, amount


def sprint_week(start, as_of: Column) -> Column:
    """Week of the sprint holding ``as_of``: floor(days / 7) + 1, null before the start."""
    s = _c(start)
    days = whole_days(s, as_of)
    return F.when(as_of >= s, (F.floor(days / F.lit(7)) + F.lit(1)).cast("int"))
