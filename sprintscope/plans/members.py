"""Member allocation, rosters, leaderboards and the nested manager figures.

Member lists are nested per manager once (``collect_list`` of structs,
ordered inside the array) and joined to the manager rows, instead of one
query per report.  A list holds one entry per member, so it grows with
the team, not with the snapshot history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary
from sprintscope.functions import rules as R
from sprintscope.operators.capacity import attach_org, member_capacity
from sprintscope.functions.text import normalize_id
from sprintscope.operators.filters import exclude_backlog, join_null_safe, require_non_blank
from sprintscope.operators.latest import current_issues
from sprintscope.operators.sprints import active_sprints, in_sprints, sprint_list, sprint_name_frame
from sprintscope.plans.teams import (
    MANAGER_SPRINT_COLUMNS,
    STRICT_MEMBER_KEYS,
    manager_sprint_figures,
    member_level,
)

ROSTER_TYPE = "struct<count:bigint,names:array<string>>"


def member_allocation_figures(base: DataFrame, keys=("manager", "assignee", "email"),
                              v: Vocabulary = DEFAULT_VOCABULARY, level: DataFrame | None = None) -> DataFrame:
    """Member allocation over ``keys``, rolled up from the per-sprint member level."""
    level = member_level(base, STRICT_MEMBER_KEYS, v) if level is None else level
    agg = level.groupBy(*keys).agg(
        F.max("individual_capacity").alias("capacity_points"),
        F.sum("assigned_points").alias("assigned_points"),
        F.sum("done_points_or_zero").alias("completed_story_points"),
        F.sum("completed_issues_count").alias("completed_issues_count"),
    )
    return (
        agg.withColumn("rate_of_completion", R.issue_completion_rate("completed_issues_count", "assigned_points"))
        .withColumn(
            "individual_allocation_status",
            R.allocation_status("assigned_points", "capacity_points", v.member_under, v.member_over),
        )
        .withColumnRenamed("assignee", "individual_name")
        .drop("completed_issues_count")
    )


def member_allocation(snapshots: DataFrame, plan: DataFrame, as_of=None,
                      v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per manager and member across all active sprints (strict base)."""
    base = current_issues(snapshots, plan, as_of, strict=True, v=v)
    return member_allocation_figures(base, v=v).select(
        "manager", "individual_name", "email", "capacity_points", "assigned_points",
        "completed_story_points", "rate_of_completion", "individual_allocation_status",
    )


def roster(members: DataFrame, keys=("manager",)) -> DataFrame:
    """Count and sorted names (nulls last, repeats kept) of overallocated members."""
    over = F.col("individual_allocation_status") == F.lit("OVERALLOCATED")
    # collect_list drops nulls, so names travel inside a struct that keeps them.
    names = F.collect_list(F.when(over, F.struct(F.col("individual_name").isNull().alias("k"),
                                                  F.col("individual_name").alias("n"))))
    return members.groupBy(*keys).agg(
        F.count_if(over).alias("overallocated_count"),
        F.transform(F.array_sort(names), lambda x: x["n"]).alias("overallocated_names"),
    )


def overallocated_roster(snapshots: DataFrame, plan: DataFrame, as_of=None,
                         v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per manager: how many members are overallocated across the active sprints, and who."""
    return roster(member_allocation(snapshots, plan, as_of, v))


def _with_roster(figures: DataFrame, rosters: DataFrame, keys) -> DataFrame:
    joined = figures.join(rosters, list(keys), "left")
    return joined.withColumn(
        "overallocated_individuals",
        F.struct(
            F.coalesce(F.col("overallocated_count"), F.lit(0).cast("bigint")).alias("count"),
            F.coalesce(F.col("overallocated_names"), F.array().cast("array<string>")).alias("names"),
        ),
    ).drop("overallocated_count", "overallocated_names")


def manager_sprint_metrics(snapshots: DataFrame, plan: DataFrame, as_of=None,
                           members_per_sprint: bool = False,
                           v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Each manager's team in each active sprint, with the overallocated roster.

    By default the roster is computed across all of the manager's active
    sprints and repeats on each sprint row; ``members_per_sprint`` computes
    it within each sprint.
    """
    sprints = sprint_list(active_sprints(snapshots, as_of))
    base = current_issues(snapshots, plan, as_of, strict=True, sprints=sprints, v=v)
    level = member_level(base, STRICT_MEMBER_KEYS, v)
    figures = manager_sprint_figures(base, plan, sprints, v, level=level)
    if members_per_sprint:
        alloc = member_allocation_figures(base, ("manager", "sprint_name", "assignee", "email"), v, level=level)
        rosters = roster(alloc, ("manager", "sprint_name")).withColumnRenamed("manager", "manager_name")
        out = _with_roster(figures, rosters, ("manager_name", "sprint_name"))
    else:
        alloc = member_allocation_figures(base, v=v, level=level)
        rosters = roster(alloc).withColumnRenamed("manager", "manager_name")
        out = _with_roster(figures, rosters, ("manager_name",))
    return out.select(*MANAGER_SPRINT_COLUMNS, "overallocated_individuals")


def manager_sprint_members_per_sprint(snapshots: DataFrame, plan: DataFrame, as_of=None,
                                      v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Manager-and-sprint figures with the roster computed within each sprint."""
    return manager_sprint_metrics(snapshots, plan, as_of, members_per_sprint=True, v=v).select(
        "manager_name", "sprint_name", "assigned_points", "team_capacity",
        "team_allocation_status", "overallocated_individuals",
    )


LEADERBOARD_COLUMNS = (
    "manager", "assignee", "email", "capacity", "story_points", "completed_story_points", "completion_rate",
)


def _leaderboard(tuples: DataFrame, v: Vocabulary) -> DataFrame:
    agg = tuples.groupBy("manager", "assignee", "email").agg(
        F.max("capacity").alias("capacity"),
        F.sum("story_points").alias("story_points"),
        F.coalesce(R.completed_points(v), F.lit(0.0)).alias("completed_story_points"),
    )
    return agg.withColumn(
        "completion_rate", R.point_completion_rate("completed_story_points", "story_points")
    ).select(*LEADERBOARD_COLUMNS)


def member_leaderboard(snapshots: DataFrame, plan: DataFrame, as_of=None, manager: str | None = None,
                       v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Members ranked by point completion over the active sprints.

    Manager and capacity come from the plan; the rows are distinct tuples
    (assignee, email, manager, points, capacity, status), so equal versions
    and different issues with equal values count once.  ``manager=None``
    computes every manager at once.
    """
    sprints = sprint_list(active_sprints(snapshots, as_of))
    rows = require_non_blank(
        exclude_backlog(in_sprints(snapshots.select("sprint_name", "employee_id", "assignee", "email",
                                                    "story_points", "status", "backlog"), sprints), v),
        ["assignee"],
    ).drop("backlog").distinct()
    plan_rows = plan.join(sprints.select(F.col("sprint_name").alias("current_sprint")),
                          "current_sprint", "left_semi")
    if manager is not None:
        plan_rows = plan_rows.filter(F.col("manager") == F.lit(manager))
    # Both sides are reduced to distinct values before the join; the result
    # takes distinct tuples anyway, so this only removes fan-out.
    plan_rows = plan_rows.select(
        normalize_id("employee_id").alias("plan_key"), "current_sprint", "manager",
        F.col("total_capacity_story_points").alias("capacity"),
    ).distinct()
    keyed = rows.withColumn("employee_key", normalize_id("employee_id"))
    paired = keyed.join(
        plan_rows,
        (keyed["employee_key"] == plan_rows["plan_key"]) & (keyed["sprint_name"] == plan_rows["current_sprint"]),
    ).select("assignee", "email", "manager", "story_points", "capacity", "status")
    return _leaderboard(paired.distinct(), v)


def member_leaderboard_latest(snapshots: DataFrame, plan: DataFrame, as_of=None,
                              manager: str | None = None,
                              v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Leaderboard counting each issue once, from its newest version.

    The manager is the plan's: that of the largest-capacity plan row paired
    with the issue's person and sprint, ties to the manager sorting first.
    """
    base = require_non_blank(current_issues(snapshots, plan, as_of, v=v), ["assignee"])
    per_manager = member_capacity(plan, by_manager=True)
    w = Window.partitionBy("employee_key", "current_sprint").orderBy(
        F.col("member_capacity").desc_nulls_last(), F.col("manager").asc_nulls_last()
    )
    plan_manager = (
        per_manager.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
        .select("employee_key", "current_sprint", F.col("manager").alias("plan_manager"))
    )
    joined = base.join(
        plan_manager,
        (normalize_id(base["employee_id"]) == plan_manager["employee_key"])
        & (base["sprint_name"] == plan_manager["current_sprint"]),
        "inner",
    ).select(base["assignee"], base["email"], plan_manager["plan_manager"].alias("manager"),
             base["story_points"], base["member_capacity"].alias("capacity"), base["status"])
    if manager is not None:
        joined = joined.filter(F.col("manager") == F.lit(manager))
    agg = joined.groupBy("manager", "assignee", "email").agg(
        F.max("capacity").alias("capacity"),
        F.sum("story_points").alias("story_points"),
        F.coalesce(F.sum(F.when(R.is_done(v), F.col("story_points"))), F.lit(0.0)).alias("completed_story_points"),
    )
    return agg.withColumn(
        "completion_rate", R.point_completion_rate("completed_story_points", "story_points")
    ).select(*LEADERBOARD_COLUMNS)


NESTED_TUPLE_COLUMNS = (
    "sprint_name", "sprint_start_date", "sprint_end_date", "assignee", "employee_id", "manager", "email",
    "associate_director", "director", "senior_director", "issue_key", "story_points", "capacity",
    "status", "priority", "issue_type", "created",
)

MEMBER_PERFORMANCE_FIELDS = (
    "individual_name", "email", "capacity_points", "assigned_points", "completed_story_points",
    "rate_of_completion", "individual_allocation_status",
)


def named_sprint_pairs(snapshots: DataFrame, plan: DataFrame, names,
                       v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Backlog-free rows of the named sprints paired with raw plan rows."""
    sprints = sprint_list(sprint_name_frame(snapshots, names))
    rows = exclude_backlog(in_sprints(snapshots, sprints), v)
    plan_rows = plan.join(sprints.select(F.col("sprint_name").alias("current_sprint")),
                          "current_sprint", "left_semi")
    return attach_org(rows, plan_rows)


def distinct_capacity_query(snapshots: DataFrame, plan: DataFrame, names,
                            v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """A manager's capacity in the dataset analysis: sum of distinct capacity values."""
    pairs = named_sprint_pairs(snapshots, plan, names, v)
    return pairs.groupBy("manager").agg(F.sum_distinct("capacity").alias("team_capacity"))


def manager_sprint_nested(snapshots: DataFrame, plan: DataFrame, names,
                          capacity: str = "distinct", members_per_sprint: bool = False,
                          v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Manager and sprint figures for named sprints, members nested best rate first.

    Rows are distinct tuples of the paired rows (no newest-row pick).  By
    default team capacity sums the distinct capacity values of the manager
    across all named sprints and member figures span all named sprints;
    ``capacity="plan"`` sums the manager's plan rows of each sprint instead,
    and ``members_per_sprint`` computes member figures within each sprint.
    """
    if capacity not in ("distinct", "plan"):
        raise ValueError("capacity must be 'distinct' or 'plan'")
    tuples = named_sprint_pairs(snapshots, plan, names, v).select(*NESTED_TUPLE_COLUMNS).distinct()
    # One roll-up serves the team figures, the capacity and the member figures.
    work = tuples.groupBy("manager", "sprint_name", "assignee", "email", "issue_key", "capacity").agg(
        *R.sprint_bounds(), R.assigned_points(), R.completed_issues(v), R.completed_points(v).alias("completed_points"), *R.mix(v))
    sums = [F.sum(c).alias(c) for c in ("assigned_points", "completed_issues_count", "completed_points", *R.MIX_COLUMNS)]
    figures = work.groupBy("manager", "sprint_name").agg(*R.sprint_bounds(), *R.team_counts(), *sums)
    if capacity == "plan":
        chosen = sprint_name_frame(snapshots, names)
        team_cap = plan.join(chosen.select(F.col("sprint_name").alias("current_sprint")), "current_sprint",
                             "left_semi").groupBy("manager", F.col("current_sprint").alias("sprint_name")).agg(
            F.sum("total_capacity_story_points").alias("team_capacity"))
        cap_keys = ["manager", "sprint_name"]
    else:
        team_cap = work.groupBy("manager").agg(F.sum_distinct("capacity").alias("team_capacity"))
        cap_keys = ["manager"]
    member_keys = ["manager", "sprint_name"] if members_per_sprint else ["manager"]
    members = work.groupBy(*member_keys, "assignee", "email").agg(
        F.max("capacity").alias("capacity_points"),
        F.sum("assigned_points").alias("assigned_points"),
        F.sum("completed_points").alias("completed_story_points"),
    )
    members = (
        members.withColumn("rate_of_completion",
                           R.point_completion_rate("completed_story_points", "assigned_points"))
        .withColumn("individual_allocation_status",
                    R.allocation_status("assigned_points", "capacity_points", v.member_under, v.member_over))
        .withColumnRenamed("assignee", "individual_name")
    )
    entry = F.struct(*[F.col(c) for c in MEMBER_PERFORMANCE_FIELDS])
    order_key = F.struct(
        F.col("rate_of_completion").isNull().alias("k1"), (-F.col("rate_of_completion")).alias("k2"),
        F.col("individual_name").isNull().alias("k3"), F.col("individual_name").alias("k4"),
        F.col("email").isNull().alias("k5"), F.col("email").alias("k6"),
    )
    nested = members.groupBy(*member_keys).agg(
        F.count_if(F.col("individual_allocation_status") == "OVERALLOCATED").alias("overallocated_individuals_count"),
        F.transform(
            F.array_sort(F.collect_list(F.struct(order_key.alias("key"), entry.alias("m")))),
            lambda x: x["m"],
        ).alias("team_members_performance"),
    )
    out = join_null_safe(join_null_safe(figures, team_cap, cap_keys), nested, member_keys)
    out = (
        out.withColumn("team_efficiency", R.point_completion_rate("completed_points", "assigned_points"))
        .withColumn("team_capacity_utilization", R.capacity_utilization("assigned_points", "team_capacity"))
        .withColumn("team_allocation_status",
                    R.allocation_status("assigned_points", "team_capacity", v.roster_under))
        .withColumn("unused_capacity", R.unused_capacity("assigned_points", "team_capacity", v.roster_unused))
        .withColumnRenamed("manager", "manager_name")
    )
    return out.select(*MANAGER_SPRINT_COLUMNS, "overallocated_individuals_count", "team_members_performance")
