"""Team figures per sprint, per manager and per manager and sprint.

Each figure set is one ``groupBy(keys).agg(...)`` over the shared base, so
the base is shuffled once per grain.  Team capacity is aggregated from the
raw plan once and joined on the grain key; it is never a correlated
lookup per figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary
from sprintscope.functions import rules as R
from sprintscope.operators.capacity import team_capacity
from sprintscope.operators.latest import current_issues
from sprintscope.operators.sprints import active_sprints, sprint_list

SPRINT_METRIC_COLUMNS = (
    "sprint_name", "sprint_start_date", "sprint_end_date", "team_capacity", "assigned_points",
    "team_members_count", "total_issues_count", "completed_issues_count", "scope_creep",
    *R.MIX_COLUMNS, "team_completion_rate", "team_capacity_utilization",
    "team_allocation_status", "unused_capacity",
)

MANAGER_METRIC_COLUMNS = (
    "manager", "team_capacity", "assigned_points", "team_members_count", "total_issues_count",
    "completed_issues_count", *R.MIX_COLUMNS, "team_completion_rate",
    "team_capacity_utilization", "team_allocation_status", "unused_capacity",
)

MANAGER_SPRINT_COLUMNS = (
    "sprint_name", "sprint_start_date", "sprint_end_date", "manager_name", "team_capacity",
    "assigned_points", "team_efficiency", "team_capacity_utilization", "team_members_count",
    "total_issues_count", "completed_issues_count", *R.MIX_COLUMNS, "team_allocation_status",
    "unused_capacity",
)

MEMBER_SPRINT_COLUMNS = (
    "sprint_name", "assignee", "email", "manager", "individual_capacity", "assigned_points",
    "total_issues_count", "completed_issues_count", "completion_rate", *R.MIX_COLUMNS,
)


def _team_rates(df: DataFrame, rate_name: str, under: float, unused: float, rate_basis: str) -> DataFrame:
    done = "completed_points" if rate_basis == "points" else "completed_issues_count"
    return (
        df.withColumn(rate_name, R.guarded_percent(done, "assigned_points"))
        .withColumn("team_capacity_utilization", R.capacity_utilization("assigned_points", "team_capacity"))
        .withColumn("team_allocation_status", R.allocation_status("assigned_points", "team_capacity", under))
        .withColumn("unused_capacity", R.unused_capacity("assigned_points", "team_capacity", unused))
    )


def member_level(base: DataFrame, keys, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Pre-aggregate the base per member grain (``keys`` include the sprint).

    The base holds one row per issue and sprint, so within a group holding
    the sprint each row is a distinct issue: issue counts are row counts and
    every coarser figure (sprint, manager and sprint, member across sprints)
    is a sum, min or max of these rows.  The large base is shuffled once,
    after map-side combining, and a sprint holding many rows is spread over
    its members.
    """
    sp = F.col("story_points")
    return base.groupBy(*keys).agg(
        F.min("sprint_start_date").alias("sprint_start_date"),
        F.max("sprint_end_date").alias("sprint_end_date"),
        F.max("member_capacity").alias("individual_capacity"),
        F.sum(sp).alias("assigned_points"),
        F.count(F.lit(1)).alias("total_issues_count"),
        R.completed_issues(v),
        F.sum(F.when(R.is_done(v), sp)).alias("done_points"),
        F.sum(F.when(R.is_done(v), sp).otherwise(F.lit(0.0))).alias("done_points_or_zero"),
        R.scope_creep(v),
        F.sum(F.when(R.is_scope_creep(v), sp)).alias("added_points"),
        *R.mix(v),
    )


def _roll_up(level: DataFrame, keys, extra=()) -> DataFrame:
    """Team figures of ``keys`` from member-level rows (plus ``extra`` aggregates)."""
    return level.groupBy(*keys).agg(
        F.min("sprint_start_date").alias("sprint_start_date"),
        F.max("sprint_end_date").alias("sprint_end_date"),
        F.sum("assigned_points").alias("assigned_points"),
        F.count_distinct("assignee").alias("team_members_count"),
        F.sum("total_issues_count").alias("total_issues_count"),
        F.sum("completed_issues_count").alias("completed_issues_count"),
        F.coalesce(F.sum("done_points"), F.lit(0.0)).alias("completed_points"),
        F.sum("scope_creep").alias("scope_creep"),
        F.coalesce(F.sum("added_points"), F.lit(0.0)).alias("added_points"),
        *[F.sum(c).alias(c) for c in R.MIX_COLUMNS],
        *extra,
    )


MEMBER_KEYS = ("sprint_name", "assignee", "email", "manager")


def sprint_figures(base: DataFrame, plan: DataFrame, v: Vocabulary = DEFAULT_VOCABULARY,
                   rate_basis: str = "issues", level: DataFrame | None = None, extra=(),
                   by=("sprint_name",)) -> DataFrame:
    """Sprint health over a base of current issues (see ``sprint_metrics``).

    ``by`` may add columns to the sprint when the base holds one row per issue
    and ``by``, such as the week.

    ``extra`` aggregates over the member-level rows are added per sprint, so a
    caller needing a member-derived figure does not compute the base twice.
    """
    level = member_level(base, (*by, "assignee", "email", "manager"), v) if level is None else level
    agg = _roll_up(level, by, extra)
    cap = plan.groupBy(F.col("current_sprint").alias("sprint_name")).agg(
        F.sum("total_capacity_story_points").alias("team_capacity")
    )
    joined = agg.join(cap, "sprint_name", "left")
    return _team_rates(joined, "team_completion_rate", v.team_under, v.team_unused, rate_basis)


def sprint_metrics(snapshots: DataFrame, plan: DataFrame, as_of=None,
                   v: Vocabulary = DEFAULT_VOCABULARY, rate_basis: str = "issues") -> DataFrame:
    """Health of each active sprint.

    Capacity sums every plan row of the sprint; the completion rate is done
    issues per assigned point unless ``rate_basis='points'``.
    """
    base = current_issues(snapshots, plan, as_of, v=v)
    return sprint_figures(base, plan, v, rate_basis).select(*SPRINT_METRIC_COLUMNS)


def sprint_metrics_points_rate(snapshots: DataFrame, plan: DataFrame, as_of=None,
                               v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Sprint health with completion as done points over assigned points."""
    base = current_issues(snapshots, plan, as_of, v=v)
    return sprint_figures(base, plan, v, rate_basis="points").select(
        "sprint_name", "assigned_points", "completed_points", "completed_issues_count",
        "team_completion_rate", "team_capacity", "team_capacity_utilization",
        "team_allocation_status", "unused_capacity",
    )


def manager_figures(base: DataFrame, plan: DataFrame, sprints: DataFrame,
                    v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Team figures per manager over a strict base.

    An issue may sit in several sprints and pass from one member to another.
    One row per member and issue is enough to count both exactly: members
    from the rows summed per member, issues from the distinct keys.
    """
    sums = ("assigned_points", "completed_points", "added_points", "completed_issues_count", *R.MIX_COLUMNS)
    points = F.coalesce("story_points", F.lit(0.0))
    work = base.groupBy("manager", "assignee", "issue_key").agg(
        R.assigned_points(), F.sum(F.when(R.is_done(v), points).otherwise(0.0)).alias("completed_points"),
        F.sum(F.when(R.is_scope_creep(v), points).otherwise(0.0)).alias("added_points"), R.completed_issues(v), *R.mix(v))
    members = work.groupBy("manager", "assignee").agg(*[F.sum(c).alias(c) for c in sums])
    teams = members.groupBy("manager").agg(F.count("assignee").alias("team_members_count"), *[F.sum(c).alias(c) for c in sums])
    issues = work.select("manager", "issue_key").distinct().groupBy("manager").agg(F.count("issue_key").alias("total_issues_count"))
    cap = team_capacity(plan, sprints, keys=("manager",))
    joined = teams.join(issues, "manager").join(cap, "manager", "left")
    return _team_rates(joined, "team_completion_rate", v.team_under, v.team_unused, "issues")


def manager_metrics(snapshots: DataFrame, plan: DataFrame, as_of=None,
                    v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Each manager's team across all active sprints (strict manager pairing)."""
    sprints = sprint_list(active_sprints(snapshots, as_of))
    base = current_issues(snapshots, plan, as_of, strict=True, sprints=sprints, v=v)
    return manager_figures(base, plan, sprints, v).select(*MANAGER_METRIC_COLUMNS)


STRICT_MEMBER_KEYS = ("manager", "sprint_name", "assignee", "email")


def manager_sprint_figures(base: DataFrame, plan: DataFrame, sprints: DataFrame,
                           v: Vocabulary = DEFAULT_VOCABULARY, rate_basis: str = "issues",
                           level: DataFrame | None = None) -> DataFrame:
    level = member_level(base, STRICT_MEMBER_KEYS, v) if level is None else level
    agg = _roll_up(level, ["manager", "sprint_name"])
    cap = team_capacity(plan, sprints).withColumnRenamed("current_sprint", "sprint_name")
    joined = agg.join(cap, ["manager", "sprint_name"], "left")
    return _team_rates(joined, "team_efficiency", v.roster_under, v.roster_unused, rate_basis).withColumnRenamed(
        "manager", "manager_name"
    )


def member_figures(base: DataFrame, v: Vocabulary = DEFAULT_VOCABULARY,
                   level: DataFrame | None = None) -> DataFrame:
    level = member_level(base, MEMBER_KEYS, v) if level is None else level
    return level.withColumn(
        "completion_rate", R.issue_completion_rate("completed_issues_count", "assigned_points")
    ).select(*MEMBER_SPRINT_COLUMNS)


def member_sprint_metrics(snapshots: DataFrame, plan: DataFrame, as_of=None,
                          v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Scorecard per sprint, assignee, email and manager (nulls form their own groups)."""
    return member_figures(current_issues(snapshots, plan, as_of, v=v), v)


def team_capacity_by_manager(snapshots: DataFrame, plan: DataFrame, as_of=None) -> DataFrame:
    """Planned capacity per manager and active sprint over raw plan rows."""
    return team_capacity(plan, active_sprints(snapshots, as_of)).select(
        "manager", "current_sprint", "team_capacity"
    )


def _sketch_value(c: str):
    # Sketches skip empty strings, so every value gets a one-character prefix;
    # a null stays null and is not counted.
    return F.concat(F.lit("~"), F.col(c))


def approx_team_counts(snapshots: DataFrame, plan: DataFrame, as_of=None, lg_config_k: int = 14,
                       v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Approximate distinct members and issues per active sprint.

    Uses mergeable HLL sketches (lgConfigK 14, about 0.8% standard error),
    which keep small groups in exact list mode; each map task ships one
    bounded sketch per sprint instead of the distinct values.
    """
    base = current_issues(snapshots, plan, as_of, v=v)
    return base.groupBy("sprint_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_value("assignee"), lg_config_k)).alias("approx_members"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_value("issue_key"), lg_config_k)).alias("approx_issues"),
    )
