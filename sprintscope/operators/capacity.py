"""Capacity-plan joins and capacity aggregates.

The plan is reduced to one row per person and sprint (``member_capacity``)
before it meets the snapshots, so the join cannot fan out and its build
side is as small as the headcount.  Keys are normalised on both sides.
Joins carry no hint: adaptive execution broadcasts the reduced plan when it
is small and otherwise runs a sort-merge join whose skewed partitions it
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.functions.text import normalize_id


def member_capacity(plan: DataFrame, by_manager: bool = False) -> DataFrame:
    """Largest capacity of a person's plan rows for a sprint, and the number of rows.

    Key: normalised ``employee_key`` and exact ``current_sprint`` (and the exact
    manager when ``by_manager``).
    """
    keys = [normalize_id("employee_id").alias("employee_key"), F.col("current_sprint")]
    if by_manager:
        keys.append(F.col("manager"))
    return (
        plan.filter(F.col("employee_id").isNotNull() & F.col("current_sprint").isNotNull())
        .groupBy(*keys)
        .agg(
            F.max("total_capacity_story_points").alias("member_capacity"),
            F.count(F.lit(1)).alias("plan_rows"),
        )
    )


def _paired(df: DataFrame, cap: DataFrame, strict: bool) -> DataFrame:
    left = df.withColumn("_employee_key", normalize_id("employee_id"))
    right = cap.withColumnRenamed("employee_key", "_employee_key").withColumnRenamed(
        "current_sprint", "_plan_sprint"
    )
    cond = [left["_employee_key"] == right["_employee_key"], left["sprint_name"] == right["_plan_sprint"]]
    if strict:
        right = right.withColumnRenamed("manager", "_plan_manager")
        cond = [left["_employee_key"] == right["_employee_key"], left["sprint_name"] == right["_plan_sprint"],
                left["manager"] == right["_plan_manager"]]
    joined = left.join(right, cond, "inner")
    return joined.select(*[left[c] for c in df.columns], right["member_capacity"])


def attach_capacity(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row with its assignee's largest planned capacity for that sprint.

    Rows of people (or sprints) without a plan row vanish; repeats stay.
    """
    return _paired(df, member_capacity(plan), strict=False)


def attach_capacity_strict(df: DataFrame, plan: DataFrame) -> DataFrame:
    """As ``attach_capacity``, and the plan row must name the snapshot's manager exactly."""
    return _paired(df, member_capacity(plan, by_manager=True), strict=True)


def attach_org(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Pair rows with raw plan rows; manager, reporting line and capacity come from the plan.

    Plan rows are not reduced first, so a person with two plan rows for a
    sprint doubles their rows.
    """
    left = df.withColumn("_employee_key", normalize_id("employee_id"))
    right = plan.select(
        normalize_id("employee_id").alias("_plan_key"),
        F.col("current_sprint").alias("_plan_sprint"),
        F.col("manager").alias("_plan_manager"),
        F.col("associate_director").alias("_plan_ad"),
        F.col("director").alias("_plan_dir"),
        F.col("senior_director").alias("_plan_sd"),
        F.col("total_capacity_story_points").alias("capacity"),
    )
    joined = left.join(
        right,
        (left["_employee_key"] == right["_plan_key"]) & (left["sprint_name"] == right["_plan_sprint"]),
        "inner",
    )
    keep = [c for c in df.columns if c not in ("manager", "associate_director", "director", "senior_director")]
    return joined.select(
        *[left[c] for c in keep],
        right["_plan_manager"].alias("manager"),
        right["_plan_ad"].alias("associate_director"),
        right["_plan_dir"].alias("director"),
        right["_plan_sd"].alias("senior_director"),
        right["capacity"],
    )


def team_capacity(plan: DataFrame, sprints: DataFrame, keys=("manager", "current_sprint")) -> DataFrame:
    """Sum of raw plan capacity per ``keys`` over the chosen sprints.

    Repeated and conflicting rows and people without issues all count.
    """
    rows = plan.join(
        sprints.select(F.col("sprint_name").alias("current_sprint")), "current_sprint", "left_semi"
    )
    return rows.groupBy(*keys).agg(F.sum("total_capacity_story_points").alias("team_capacity"))


def distinct_capacity(paired: DataFrame, keys=("manager",)) -> DataFrame:
    """Sum of the distinct non-null capacity values per ``keys`` (equal values count once)."""
    return paired.groupBy(*keys).agg(F.sum_distinct("capacity").alias("team_capacity"))
