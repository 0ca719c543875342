"""Facts over the issue-level export.

All of them read ``issue_details`` (newest non-backlog row per sprint and
issue) and reduce it with one aggregation per grain; a null sprint name is
a group of its own.  Arrays of keys are sorted inside the aggregate, so no
ordering crosses the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary
from sprintscope.operators.latest import issue_details


def assignee_rollup(details: DataFrame, keys=("assignee",)) -> DataFrame:
    """Per assignee: sorted issue keys (repeats kept), points, largest capacity,
    spill-over sum and issue count.  Null assignees are dropped."""
    return (
        details.filter(F.col("assignee").isNotNull())
        .groupBy(*keys)
        .agg(
            F.array_sort(F.collect_list("issue_key")).alias("issue_keys"),
            F.coalesce(F.sum("story_points"), F.lit(0.0)).alias("total_story_points"),
            F.max("total_capacity_story_points").alias("total_capacity_story_points"),
            F.coalesce(F.sum("spill_over_count"), F.lit(0).cast("bigint")).alias("spill_over_count"),
            F.count(F.lit(1)).alias("total_issues"),
        )
    )


def sprint_totals(details: DataFrame) -> DataFrame:
    """Per sprint: points, issue count, capacity counting each assignee once, utilisation.

    Two aggregation levels: per sprint and assignee first, then per sprint,
    so the capacity of a person counts once however many issues they hold.
    """
    per_person = details.groupBy("sprint_name", "assignee").agg(
        F.sum("story_points").alias("sp"),
        F.count_distinct("issue_key").alias("n"),
        F.max("total_capacity_story_points").alias("cap"),
    )
    totals = per_person.groupBy("sprint_name").agg(
        F.coalesce(F.sum("sp"), F.lit(0.0)).alias("total_story_points"),
        F.sum("n").cast("bigint").alias("number_of_issues"),
        F.sum(F.when(F.col("assignee").isNotNull(), F.col("cap"))).alias("total_capacity"),
    )
    return totals.withColumn(
        "capacity_utilization",
        F.round(
            F.when(F.col("total_capacity") > 0,
                   F.col("total_story_points") / F.col("total_capacity") * F.lit(100.0)).otherwise(F.lit(0.0)),
            2,
        ),
    )


def value_distribution(details: DataFrame, column: str) -> DataFrame:
    """Row count per sprint and raw value of ``column`` (values taken exactly)."""
    return details.groupBy("sprint_name", column).agg(F.count(F.lit(1)).alias("issue_count"))


def spillover_summary(details: DataFrame) -> DataFrame:
    """Per sprint: issues carried over from earlier sprints, their keys and points."""
    spilled = F.col("spill_over_count") > 0
    return details.groupBy("sprint_name").agg(
        F.count_if(spilled).alias("spilled_issues"),
        F.array_sort(F.collect_list(F.when(spilled, F.col("issue_key")))).alias("spilled_issue_keys"),
        F.coalesce(F.sum(F.when(spilled, F.col("story_points"))), F.lit(0.0)).alias("spilled_points"),
    )


def label_summary(raw_details: DataFrame) -> DataFrame:
    """Sorted distinct labels per sprint (exact text); an empty list when none.

    Labels are de-duplicated per sprint before they are collected, so each
    partial aggregate holds distinct values only.
    """
    sprints = raw_details.select("sprint_name").distinct()
    labels = (
        raw_details.select("sprint_name", F.explode("labels").alias("label"))
        .filter(F.col("label").isNotNull())
        .distinct()
        .groupBy("sprint_name")
        .agg(F.array_sort(F.collect_list("label")).alias("labels"))
    )
    return sprints.join(labels, sprints["sprint_name"].eqNullSafe(labels["sprint_name"]), "left").select(
        sprints["sprint_name"], F.coalesce(labels["labels"], F.array().cast("array<string>")).alias("labels")
    )


def blocked_issues(details: DataFrame, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Issues on hold per sprint and issue type: count, points and sorted keys."""
    return (
        details.filter(F.col("status") == F.lit(v.blocked_status))
        .groupBy("sprint_name", "issue_type")
        .agg(
            F.count(F.lit(1)).alias("blocked_count"),
            F.coalesce(F.sum("story_points"), F.lit(0.0)).alias("blocked_points"),
            F.array_sort(F.collect_list("issue_key")).alias("issue_keys"),
        )
    )


def primary_component(raw_details: DataFrame) -> DataFrame:
    """Most frequent component per sprint; ties go to the name sorting first."""
    counts = (
        raw_details.select("sprint_name", F.explode("component_s").alias("component"))
        .filter(F.col("component").isNotNull())
        .groupBy("sprint_name", "component")
        .agg(F.count(F.lit(1)).alias("component_count"))
    )
    w = Window.partitionBy("sprint_name").orderBy(F.col("component_count").desc(), F.col("component").asc())
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("sprint_name", F.col("component").alias("primary_component"), "component_count")
    )


# Queries over the snapshot table -------------------------------------------

#: What the functions above read of an issue.
FACT_COLUMNS = (
    "sprint_name", "issue_key", "manager", "assignee", "issue_type", "status", "priority", "story_points",
    "total_capacity_story_points", "spill_over_count", "labels", "component_s",
)


def assignee_rollup_query(snapshots: DataFrame, manager: str | None = None) -> DataFrame:
    columns = ("assignee", "issue_key", "story_points", "total_capacity_story_points", "spill_over_count")
    return assignee_rollup(issue_details(snapshots, manager=manager, columns=columns)).select(
        "assignee", "issue_keys", "total_story_points", "total_capacity_story_points",
        "spill_over_count", "total_issues",
    )


def sprint_totals_query(snapshots: DataFrame) -> DataFrame:
    columns = ("sprint_name", "assignee", "issue_key", "story_points", "total_capacity_story_points")
    return sprint_totals(issue_details(snapshots, columns=columns)).select(
        "sprint_name", "total_story_points", "number_of_issues", "total_capacity", "capacity_utilization"
    )


def status_distribution(snapshots: DataFrame) -> DataFrame:
    return value_distribution(issue_details(snapshots, columns=("sprint_name", "status")), "status")


def priority_distribution(snapshots: DataFrame) -> DataFrame:
    return value_distribution(issue_details(snapshots, columns=("sprint_name", "priority")), "priority")


def spillover_summary_query(snapshots: DataFrame) -> DataFrame:
    return spillover_summary(issue_details(snapshots, columns=("sprint_name", "issue_key", "spill_over_count", "story_points")))


def label_summary_query(snapshots: DataFrame) -> DataFrame:
    return label_summary(issue_details(snapshots, flatten_lists=False, columns=("sprint_name", "labels")))


def blocked_issues_query(snapshots: DataFrame) -> DataFrame:
    return blocked_issues(issue_details(snapshots, columns=("sprint_name", "issue_type", "issue_key", "status", "story_points")))


def primary_component_query(snapshots: DataFrame) -> DataFrame:
    return primary_component(issue_details(snapshots, flatten_lists=False, columns=("sprint_name", "component_s")))
