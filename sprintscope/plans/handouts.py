"""The leaderboard of each manager's members as files that hold nobody else's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.operators.filters import for_scope
from sprintscope.plans.members import LEADERBOARD_COLUMNS, member_leaderboard
from sprintscope.sources.versions import publish, read_parts

HANDOUT_SCHEMA = ("manager string, position int, assignee string, email string, capacity double, "
                  "story_points double, completed_story_points double, completion_rate double")


def handout_folder(manager: Column) -> Column:
    """Folder name of a manager's files.

    A hash, since file systems and partition columns mix up names that differ
    only in case, padding or Unicode form, and null with the empty name.
    """
    return F.coalesce(F.sha2(manager.cast("binary"), 256), F.lit("no-manager"))


def manager_handout_run(snapshots: DataFrame, plan: DataFrame, path: str, as_of=None, manager: str | None = None) -> DataFrame:
    """Write each manager's leaderboard below ``path`` and return what the files hold.

    position numbers a manager's members from the highest completion rate
    down, ties by assignee and email, nulls last; the files hold the rows in
    that order.  A run for one manager replaces that manager's files only; a
    run for all replaces everyone's, so managers without members lose theirs.
    """
    rank = Window.partitionBy("manager").orderBy(F.col("completion_rate").desc_nulls_last(), F.col("assignee").asc_nulls_last(), F.col("email").asc_nulls_last())
    first, *rest = LEADERBOARD_COLUMNS
    rows = member_leaderboard(snapshots, plan, as_of, manager).select(first, F.row_number().over(rank).alias("position"), *rest)
    rows = rows.withColumn("handout", handout_folder(F.col("manager")))
    publish(rows.repartition("handout").sortWithinPartitions("handout", "position"), path, by="handout", whole=manager is None)
    return for_scope(read_parts(snapshots.sparkSession, path, HANDOUT_SCHEMA, "handout").drop("handout"), "manager", manager)
