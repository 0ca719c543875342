"""What the repeated extracts say about time: change periods and time in status.

The tracker is extracted again and again, so most rows of an issue repeat
the state before them.  ``extract_states`` reduces the snapshots to one
narrow row per issue, sprint and extract; windows over an issue's few rows
do the rest, so no task ever holds a whole sprint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.operators.filters import exclude_backlog
from sprintscope.operators.latest import full_tie_order, pick_newest
from sprintscope.operators.sizing import broadcast_if_small

ISSUE = ("issue_key", "sprint_name")
STATE = ("status", "story_points", "assignee", "manager", "priority", "issue_type", "backlog")
MICROS_PER_HOUR = 3_600_000_000


def extract_states(snapshots: DataFrame) -> DataFrame:
    """One row per issue, sprint and extract time: the state as that extract saw it.

    Rows of one instant mostly agree, so their states are reduced to a set;
    only where they differ are the full rows read, to apply the tie rule of
    the newest-row pick.
    """
    keys = [*ISSUE, "execution_timestamp"]
    states = snapshots.groupBy(*keys).agg(F.collect_set(F.struct(*STATE)).alias("states"))
    agreed = states.where(F.size("states") == 1).select(*keys, F.col("states")[0].alias("s")).select(*keys, "s.*")
    differing = broadcast_if_small(states.where(F.size("states") > 1).select(*[F.col(k).alias(f"_{k}") for k in keys]))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    rows = snapshots.join(differing, same[0] & same[1] & same[2], "left_semi")
    return agreed.unionByName(pick_newest(rows, keys, full_tie_order(snapshots.columns, ISSUE)).select(*keys, *STATE))


def issue_history(snapshots: DataFrame) -> DataFrame:
    """One row per period in which an issue kept the same state in a sprint.

    A state that returns after another starts a new period; the last period
    has no end.
    """
    by_time = Window.partitionBy(*ISSUE).orderBy("execution_timestamp")
    state = F.struct(*STATE)
    versions = (
        extract_states(snapshots)
        .withColumn("_new", (~state.eqNullSafe(F.lag(state).over(by_time))).cast("int"))
        .withColumn("version", F.sum("_new").over(by_time).cast("int"))
    )
    periods = versions.groupBy(*ISSUE, "version").agg(
        F.min("execution_timestamp").alias("valid_from"), F.count(F.lit(1)).alias("extracts_count"), F.first(state).alias("s"))
    following = F.lead("valid_from").over(Window.partitionBy(*ISSUE).orderBy("version"))
    return periods.withColumn("valid_to", following).select(
        *ISSUE, "version", "valid_from", "valid_to", *[F.col(f"s.{c}").alias(c) for c in STATE], "extracts_count")


def issue_history_build(snapshots: DataFrame, path: str) -> DataFrame:
    """Write the change history as a new table at ``path`` and return it."""
    issue_history(snapshots).write.parquet(path)
    return snapshots.sparkSession.read.parquet(path)


def time_in_status(snapshots: DataFrame) -> DataFrame:
    """Hours that each sprint's issues spent in each status.

    A status lasts until the issue's next extract row, the last one until the
    sprint's newest extract.  Time in the backlog ends a stay and isn't counted.
    """
    rows = snapshots.where(F.col("sprint_name").isNotNull())
    newest = rows.groupBy("sprint_name").agg(F.max("execution_timestamp").alias("_newest"))
    following = F.lead("execution_timestamp").over(Window.partitionBy(*ISSUE).orderBy("execution_timestamp"))
    stays = exclude_backlog(extract_states(rows).withColumn("_next", following)).join(newest, "sprint_name")
    issues = stays.groupBy("sprint_name", "status", "issue_key").agg(
        F.sum(F.unix_micros(F.coalesce("_next", "_newest")) - F.unix_micros("execution_timestamp")).alias("micros"),
        F.max(F.col("_next").isNull()).alias("now"))
    hours = F.col("micros") / F.lit(MICROS_PER_HOUR)
    return issues.groupBy("sprint_name", "status").agg(
        F.count(F.lit(1)).alias("issues_count"), F.count_if("now").alias("issues_now"),
        (F.sum("micros") / F.lit(MICROS_PER_HOUR)).alias("total_hours"),
        F.median(hours).alias("median_hours"), F.max(hours).alias("longest_hours"))
