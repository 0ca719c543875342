"""Which sprints a run reports on."""

from __future__ import annotations

import datetime as _dt
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_AS_OF
from sprintscope.operators.sizing import small_table


def as_of_literal(as_of: _dt.datetime | str | None = None) -> Column:
    """The reporting instant as a timestamp literal (UTC session), never the clock."""
    value = DEFAULT_AS_OF if as_of is None else as_of
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def active_sprints(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Distinct sprint names with any row, backlog or not, ending strictly after ``as_of``.

    There is no start test, so sprints that have not begun count; one
    qualifying row is enough.
    """
    return (
        snapshots.filter(F.col("sprint_end_date") > as_of_literal(as_of))
        .filter(F.col("sprint_name").isNotNull())
        .select("sprint_name")
        .distinct()
    )


def named_sprints(snapshots: DataFrame, names) -> DataFrame:
    """Listed sprint names that occur in the snapshots, whatever their dates.

    ``names`` is a list of names or a DataFrame with a ``sprint_name`` column.
    """
    wanted = sprint_name_frame(snapshots, names)
    return (
        snapshots.select("sprint_name")
        .join(wanted, "sprint_name", "left_semi")
        .distinct()
    )


def sprint_name_frame(snapshots: DataFrame, names) -> DataFrame:
    if isinstance(names, DataFrame):
        return names.select("sprint_name").distinct()
    listed = sorted({n for n in names if n is not None})
    spark = snapshots.sparkSession
    return spark.createDataFrame([(n,) for n in listed], "sprint_name string")


def sprint_list(sprints: DataFrame) -> DataFrame:
    """``sprints`` as a short list to broadcast, computed now; unchanged when it is too long for that."""
    listed = small_table(sprints)
    return sprints if listed is None else listed


def in_sprints(snapshots: DataFrame, sprints: DataFrame) -> DataFrame:
    """Rows of the chosen sprints, each exactly as often as in the input.

    A semi join, so a sprint with n rows never multiplies its rows by n.  With
    a ``sprint_list`` the rows are filtered where they are read.
    """
    return snapshots.join(sprints.select("sprint_name"), "sprint_name", "left_semi")


def most_recent_sprint(snapshots: DataFrame) -> DataFrame:
    """The one sprint with the latest non-null end; ties go to the name sorting first."""
    return (
        snapshots.filter(F.col("sprint_name").isNotNull() & F.col("sprint_end_date").isNotNull())
        .groupBy("sprint_name")
        .agg(F.max("sprint_end_date").alias("sprint_end_date"))
        .orderBy(F.col("sprint_end_date").desc(), F.col("sprint_name").asc())
        .limit(1)
    )

