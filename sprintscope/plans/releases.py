"""Progress of epics and releases across all sprints and the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary
from sprintscope.functions import rules as R
from sprintscope.operators.latest import newest_rows

ON_HOLD = "Hold"


def epic_release_progress(snapshots: DataFrame, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One row per epic and release that the newest row of an issue names.

    An issue counts once in its epic and once in each of its releases, with
    the state it has now, whichever sprint or backlog it sits in.  Null and
    empty names are none.  Open issues outside sprint work are unscheduled;
    last_sprint_end is when the last of the scheduled ones is due.
    """
    issues = newest_rows(snapshots, ("issue_key",), ("issue_key", "epic_link", "fix_version_s", "status", "backlog", "story_points", "sprint_end_date"))
    named = lambda kind, name: F.struct(F.lit(kind).alias("kind"), name.alias("name"))
    releases = F.transform(F.array_distinct(F.coalesce("fix_version_s", F.array().cast("array<string>"))), lambda name: named("release", name))
    is_open = ~F.coalesce(R.is_done(v), F.lit(False))
    scheduled = F.coalesce(F.col("backlog") == v.backlog_flag, F.lit(False))
    points = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("story_points"))), F.lit(0.0))
    return (
        issues.withColumn("subject", F.explode(F.concat(F.array(named("epic", F.col("epic_link"))), releases)))
        .select("subject.kind", "subject.name", "status", "backlog", "story_points", "sprint_end_date").where("name <> ''")
        .groupBy("kind", "name").agg(
            F.count("*").alias("issues_count"),
            F.count_if(~is_open).alias("done_issues"),
            F.count_if(is_open & (F.col("status") == ON_HOLD)).alias("blocked_issues"),
            F.count_if(is_open & ~scheduled).alias("unscheduled_issues"),
            F.count_if(F.col("story_points").isNull()).alias("unestimated_issues"),
            points(F.lit(True)).alias("total_points"),
            points(~is_open).alias("done_points"),
            F.max(F.when(is_open & scheduled, F.col("sprint_end_date"))).alias("last_sprint_end"))
    )
