"""How sprints went: their figures week by week, and their balance at the end.

Both look at issues as of past instants.  Every snapshot row falls into the
span between two instants, and the newest row of each span is all that is
needed: an issue's state at an instant is that of its last span before it.
One pass over the history thus answers for any number of instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary
from sprintscope.functions import rules as R
from sprintscope.operators.filters import exclude_backlog
from sprintscope.operators.latest import CURRENT_ISSUE_COLUMNS, newest_paired, newest_rows
from sprintscope.operators.sizing import small_table
from sprintscope.operators.sprints import as_of_literal
from sprintscope.plans.teams import sprint_figures
from sprintscope.sources.versions import publish, read_published

WEEK = 7 * 24 * 3_600_000_000

WEEKLY_SCHEMA = (
    "sprint_name string, week int, week_end timestamp, team_capacity double, assigned_points double, "
    "completed_points double, total_issues_count bigint, completed_issues_count bigint, "
    "team_completion_rate double, team_capacity_utilization double, team_allocation_status string"
)
CLOSEOUT_SCHEMA = (
    "sprint_name string, issue_key string, committed boolean, added boolean, removed boolean, completed boolean, "
    "unfinished boolean, carried_over boolean, points_at_start double, points_at_end double, status_at_end string"
)
#: The figures of a closed sprint; the first ones count points as they stood at its start.
AT_START, AT_END = ("committed", "removed"), ("added", "completed", "unfinished", "carried_over")


def sprint_spans(snapshots: DataFrame) -> DataFrame:
    """Start (earliest) and end (latest) of each sprint over all its rows; sprints lacking either are left out."""
    spans = snapshots.where("sprint_name is not null").groupBy("sprint_name").agg(
        F.min("sprint_start_date").alias("start"), F.max("sprint_end_date").alias("end"))
    spans = spans.where("start is not null and end is not null")
    listed = small_table(spans)
    return spans if listed is None else listed


def _instant(micros: Column) -> Column:
    return F.timestamp_micros(micros.cast("bigint"))


def weekly_progress(snapshots: DataFrame, plan: DataFrame, as_of=None, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Figures of every sprint as they stood at the end of each of its weeks that is over.

    Week n ends 7n days after the sprint's start or with the sprint.  An issue
    counts with its newest sprint-work row before that instant whose person is
    in the plan; the plan is taken as it is now.  Weeks before a sprint's first
    such row are left out.
    """
    start, end, now, at = (F.unix_micros(c) for c in (F.col("start"), F.col("end"), as_of_literal(as_of), F.col("execution_timestamp")))
    weeks = F.when(now >= end, F.ceil((end - start) / WEEK)).otherwise(F.floor((now - start) / WEEK)).cast("int")
    spans = sprint_spans(snapshots).select("sprint_name", "start", "end", weeks.alias("weeks")).where("weeks > 0")
    columns = [c for c in CURRENT_ISSUE_COLUMNS if c != "member_capacity"]
    rows = exclude_backlog(snapshots.select(*columns, "backlog"), v).drop("backlog").join(spans, "sprint_name").where(at < end)
    rows = rows.withColumn("week", F.greatest(F.lit(1), F.floor((at - start) / WEEK) + 1).cast("int")).where("week <= weeks")
    picked = newest_paired(rows, plan, ("issue_key", "sprint_name", "week"))
    following = F.lead("week").over(Window.partitionBy("issue_key", "sprint_name").orderBy("week"))
    # A row stands for its issue until the week of the next one.
    held = picked.withColumn("until", F.coalesce(following - 1, "weeks")).withColumn("week", F.explode(F.sequence("week", "until")))
    figures = sprint_figures(held, plan, v, by=("sprint_name", "week")).join(spans.select("sprint_name", "start", "end"), "sprint_name")
    return figures.withColumn("week_end", F.least("end", _instant(start + F.col("week") * WEEK))).select(*_names(WEEKLY_SCHEMA))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def weekly_progress_run(snapshots: DataFrame, plan: DataFrame, path: str, as_of=None,
                        v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Bring the table of weekly figures at ``path`` up to date and return it.

    All weeks of the sprints in ``snapshots`` are computed anew, so extract
    rows that arrive late correct the weeks they belong to; sprints that are no
    longer in ``snapshots`` keep their rows.  The table changes as a whole.
    """
    spark = snapshots.sparkSession
    known = snapshots.select("sprint_name").where("sprint_name is not null").distinct()
    earlier = read_published(spark, path, WEEKLY_SCHEMA).join(known, "sprint_name", "left_anti")
    publish(earlier.unionByName(weekly_progress(snapshots, plan, as_of, v)), path)
    return read_published(spark, path, WEEKLY_SCHEMA)


def closed_sprint_issues(snapshots: DataFrame, as_of=None, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Every issue that was in a finished sprint at its start or its end, with the figures it belongs to.

    An issue is in a sprint when its newest row of that sprint up to the
    instant is sprint work.  It is carried over when it is unfinished and was
    ever sprint work in a sprint that started later.
    """
    spans = sprint_spans(snapshots)
    closed = spans.where(F.col("end") <= as_of_literal(as_of)).withColumnRenamed("sprint_name", "_sprint")
    at_end = F.col("execution_timestamp") > F.col("start")
    rows = snapshots.join(closed, F.col("sprint_name") == F.col("_sprint")).where(F.col("execution_timestamp") <= F.col("end"))
    rows = rows.select(*snapshots.columns, at_end.alias("_after_start"))
    newest = newest_rows(rows, ("issue_key", "sprint_name", "_after_start"), ("issue_key", "sprint_name", "_after_start", "backlog", "status", "story_points"))
    state = F.struct("backlog", "status", "story_points")
    issues = newest.groupBy("issue_key", "sprint_name").agg(
        F.max(F.when(~F.col("_after_start"), state)).alias("first"), F.max_by(state, "_after_start").alias("last"))

    def inside(state_col):
        return F.coalesce(F.col(f"{state_col}.backlog") == F.lit(v.backlog_flag), F.lit(False))

    issues = issues.select("issue_key", "sprint_name", inside("first").alias("committed"), inside("last").alias("_in"),
                           F.col("first.story_points").alias("points_at_start"), F.col("last.story_points").alias("points_at_end"),
                           F.col("last.status").alias("status_at_end")).where("committed or _in")
    last_start = exclude_backlog(snapshots.select("issue_key", "sprint_name", "backlog"), v).join(spans, "sprint_name").groupBy(
        "issue_key").agg(F.max("start").alias("last_start"))
    done = F.coalesce(F.col("status_at_end").isin(*v.done_statuses), F.lit(False))
    issues = issues.join(spans, "sprint_name").join(last_start, "issue_key", "left").select(
        "*", (F.col("_in") & ~F.col("committed")).alias("added"), (F.col("committed") & ~F.col("_in")).alias("removed"),
        (F.col("_in") & done).alias("completed"), (F.col("_in") & ~done).alias("unfinished"))
    carried = F.col("unfinished") & F.coalesce(F.col("last_start") > F.col("start"), F.lit(False))
    return issues.withColumn("carried_over", carried).select(*_names(CLOSEOUT_SCHEMA))


def sprint_closeout_run(snapshots: DataFrame, path: str, as_of=None, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Work committed, added, removed, completed, left and carried over in each sprint that has ended.

    The issues behind the figures are written to the table at ``path`` first,
    and the figures are counted from it.
    """
    publish(closed_sprint_issues(snapshots, as_of, v), path)
    issues = read_published(snapshots.sparkSession, path, CLOSEOUT_SCHEMA)
    figures = [(name, points) for names, points in ((AT_START, "points_at_start"), (AT_END, "points_at_end")) for name in names]
    sums = issues.groupBy("sprint_name").agg(
        *[F.count_if(name).alias(f"{name}_issues") for name, _ in figures],
        *[F.sum(F.when(F.col(name), F.col(points))).alias(f"{name}_points") for name, points in figures])
    closed = sprint_spans(snapshots).where(F.col("end") <= as_of_literal(as_of))
    order = ("committed", "added", "removed", "completed", "unfinished", "carried_over")
    return closed.join(sums, "sprint_name", "left").select(
        "sprint_name", F.col("start").alias("sprint_start_date"), F.col("end").alias("sprint_end_date"),
        *[c for name in order for c in (F.coalesce(f"{name}_issues", F.lit(0).cast("bigint")).alias(f"{name}_issues"),
                                        F.coalesce(f"{name}_points", F.lit(0.0)).alias(f"{name}_points"))])
