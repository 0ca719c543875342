"""Where tracker and capacity plan disagree, and what the reports leave out because of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.functions.text import normalize_id
from sprintscope.operators.capacity import member_capacity
from sprintscope.operators.filters import exclude_backlog
from sprintscope.operators.sprints import active_sprints, in_sprints


def plan_reconciliation(snapshots: DataFrame, plan: DataFrame, as_of=None) -> DataFrame:
    """One row per sprint and person that the tracker or the plan names.

    ``finding`` is matched, not_in_plan, no_issues, or unknown_sprint for plan
    rows of a sprint that no snapshot has.  An issue is unreported when none of
    its rows in the sprint belongs to a planned person (for manager reports:
    planned under the same manager).
    """
    person = ["sprint_name", "employee_id"]
    active = active_sprints(snapshots, as_of)
    planned = member_capacity(plan).select(
        F.col("current_sprint").alias("sprint_name"), F.col("employee_key").alias("employee_id"), F.lit(True).alias("_planned"))
    managed = member_capacity(plan, by_manager=True).select(
        F.col("current_sprint").alias("sprint_name"), F.col("employee_key").alias("employee_id"), "manager", F.lit(True).alias("_managed"))
    worked = (
        exclude_backlog(in_sprints(snapshots.select(*person, "manager", "issue_key", "backlog", "sprint_end_date"), active))
        .select("sprint_name", normalize_id("employee_id").alias("employee_id"), "manager", "issue_key").distinct()
        .join(planned, person, "left").join(managed, [*person, "manager"], "left")
    )
    reported = worked.groupBy("sprint_name", "issue_key").agg(F.max("_planned").alias("_planned"), F.max("_managed").alias("_managed"))
    tracker = worked.select(*person, "issue_key").distinct().join(reported, ["sprint_name", "issue_key"]).groupBy(*person).agg(
        F.count(F.lit(1)).alias("issues_count"), F.count_if(F.col("_planned").isNull()).alias("unreported_issues"),
        F.count_if(F.col("_managed").isNull()).alias("unreported_for_manager"))
    known = snapshots.select("sprint_name").distinct().join(active.withColumn("_active", F.lit(True)), "sprint_name", "left").select(
        "sprint_name", F.lit(True).alias("_known"), "_active")
    capacity = F.col("total_capacity_story_points")
    sheet = (
        plan.select(F.col("current_sprint").alias("sprint_name"), normalize_id("employee_id").alias("employee_id"), capacity)
        .join(known, "sprint_name", "left").where("_active or _known is null")
        .groupBy(*person, F.col("_known").isNull().alias("_unknown"))
        .agg(F.count(F.lit(1)).alias("plan_rows"), F.min(capacity).alias("min_capacity"), F.max(capacity).alias("max_capacity"))
    )
    finding = (
        F.when(F.col("_unknown"), "unknown_sprint").when(F.col("plan_rows").isNull(), "not_in_plan")
        .when(F.col("issues_count").isNull(), "no_issues").otherwise("matched")
    )
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("issues_count", "unreported_issues", "unreported_for_manager", "plan_rows")}
    return tracker.join(sheet, person, "full").select(*person, finding.alias("finding"), *counts.values(), "min_capacity", "max_capacity")
