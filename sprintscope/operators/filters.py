"""Row filters and the distinct-version de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary

DEFAULT_VERSION_COLUMNS = ("issue_key", "sprint_name", "assignee", "email", "story_points", "status")


def exclude_backlog(df: DataFrame, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Sprint work only: the backlog flag equals 'N' exactly (null, 'n', ' N' drop)."""
    return df.filter(F.col("backlog") == F.lit(v.backlog_flag))


def require_non_blank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null or the empty string."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(""))
    return df.filter(cond)


def assigned_rows(df: DataFrame, also_manager: bool = False) -> DataFrame:
    """Rows with an assignee (and, optionally, a manager) that is neither null nor ''."""
    return require_non_blank(df, ["assignee", "manager"] if also_manager else ["assignee"])


def for_scope(df: DataFrame, key: str, value) -> DataFrame:
    """Narrow a result to one sprint or one manager; ``None`` keeps everything."""
    if value is None:
        return df
    return df.filter(F.col(key) == F.lit(value))


def distinct_versions(df: DataFrame, cols: Sequence[str] = DEFAULT_VERSION_COLUMNS) -> DataFrame:
    """Distinct value tuples over ``cols``; nulls compare equal, text exactly."""
    return df.select(*cols).distinct()


REPORT_ORDERS = {
    "sprint": ("sprint_name",),
    "manager": ("manager",),
    "sprint_assignee": ("sprint_name", "assignee"),
}


def order_report(df: DataFrame, by: str) -> DataFrame:
    """Final ordering of a result for display: by sprint, by manager, by sprint and
    assignee, or by completion rate descending (``by='rate'``); every column of
    the row breaks remaining ties, so the order is total."""
    if by == "rate":
        lead = [F.col("completion_rate").desc_nulls_last()]
        used = {"completion_rate"}
    else:
        lead = [F.col(c).asc_nulls_last() for c in REPORT_ORDERS[by]]
        used = set(REPORT_ORDERS[by])
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in used
            and not str(df.schema[c].dataType).startswith(("ArrayType", "MapType", "StructType"))]
    return df.orderBy(*lead, *rest)


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "left") -> DataFrame:
    """Join on equal ``keys`` where null equals null; keeps the left side's keys once."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])
