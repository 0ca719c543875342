"""Newest-row picks over the snapshot history.

``latest_snapshot`` keeps one row per issue and sprint with a total order,
so the pick is deterministic whatever the row order or partitioning.
Spark plans ``row_number() == 1`` as a partial ``WindowGroupLimit`` before
the shuffle and a final one after it: each map task forwards at most one
row per key, so a key holding a large share of the rows never lands whole
in one task.

``newest_rows`` picks on narrow columns: long texts stay where they are read,
but for the few keys whose newest rows can only be told apart by them.

``current_issues`` is the shared base of the team and member figures.  Backlog
filter and capacity join come before the pick, so an older row wins when the
newest one is backlog or unpaired.  Rows that a newer one of the same issue,
sprint and person replaces can't win either way, so they go first and only
the rest meets the plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary
from sprintscope.functions.text import join_array, normalize_id
from sprintscope.operators.capacity import attach_capacity, attach_capacity_strict
from sprintscope.operators.filters import exclude_backlog, for_scope
from sprintscope.operators.sizing import broadcast_if_small, small_table
from sprintscope.operators.sprints import active_sprints, in_sprints
from sprintscope.schemas import LIST_COLUMNS, SNAPSHOT_COLUMNS
from sprintscope.session import materialize

# Tie order of the newest-row pick after the extract time.
LEADING_TIES = ("story_points", "status", "employee_id", "assignee")

CURRENT_ISSUE_TIES = (
    "story_points", "status", "employee_id", "assignee", "email", "manager",
    "priority", "issue_type", "created", "sprint_start_date", "sprint_end_date",
)

CURRENT_ISSUE_COLUMNS = (
    "sprint_name", "issue_key", "sprint_start_date", "sprint_end_date", "assignee",
    "employee_id", "email", "manager", "story_points", "member_capacity", "status",
    "priority", "issue_type", "created", "execution_timestamp",
)

# Texts of any length.
LONG_COLUMNS = ("summary", "description", "acceptance_criteria", "most_recent_comment")
# Keys whose newest rows differ in later columns only; about 100 bytes each when broadcast.
MOST_CONTESTED = 1_000_000

LATEST_COLUMNS = (
    "issue_key", "sprint_name", "execution_timestamp", "project", "status", "story_points",
    "assignee", "employee_id", "email", "manager", "priority", "issue_type", "backlog",
    "created", "sprint_start_date", "sprint_end_date",
)


def full_tie_order(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Extract time, the leading ties, then every other column in table order."""
    lead = ["execution_timestamp", *LEADING_TIES]
    rest = [c for c in columns if c not in lead and c not in keys]
    return [c for c in lead if c in columns] + rest


def pick_newest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``, all descending with nulls last."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _row_hash(snapshots: DataFrame) -> Column:
    """One number for all values of a row; nulls count by their place, lists by their elements."""
    lists = {f.name for f in snapshots.schema.fields if f.dataType.typeName() in ("array", "map", "struct")}
    values = [F.to_json(c) if c in lists else F.col(c) for c in snapshots.columns]
    return F.xxhash64(F.array(*[F.col(c).isNull() for c in snapshots.columns]), *values)


def newest_rows(snapshots: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``columns`` of the newest row per ``keys``, equal to a pick over whole rows.

    The shuffle holds the keys, the leading order columns, ``columns`` and a
    hash of the row.  Where rows tie on the leading columns but have different
    hashes, only those keys' rows are read again in full.
    """
    order = full_tie_order(snapshots.columns, keys)
    wanted = [c for c in columns if c not in keys]
    lead = [c for c in ("execution_timestamp", *LEADING_TIES) if c not in keys]
    narrow = snapshots.select(*dict.fromkeys([*keys, *lead, *wanted]), _row_hash(snapshots).alias("_row"))
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in lead])
    best = materialize(
        narrow.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1)
        .groupBy(*keys).agg(F.first(F.struct(F.col("execution_timestamp").alias("_at"), *wanted)).alias("_best"),
                            (F.min("_row") != F.max("_row")).alias("_contested")))
    agreed = best.filter(~F.col("_contested")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in wanted])
    contested = best.filter("_contested").select(F.col("_best._at").alias("_at"), *[F.col(k).alias(f"_{k}") for k in keys])
    same = F.col("execution_timestamp").eqNullSafe(F.col("_at"))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    rows = snapshots.join(broadcast_if_small(contested, MOST_CONTESTED), same, "left_semi")
    return agreed.unionByName(pick_newest(rows, keys, order).select(*keys, *wanted)).select(*columns)


def latest_snapshot(snapshots: DataFrame, keys: Sequence[str] = ("issue_key", "sprint_name"),
                    columns: Sequence[str] = LATEST_COLUMNS) -> DataFrame:
    """The newest extract row per issue and sprint, over all rows."""
    return newest_rows(snapshots, keys, columns)


def current_issues(
    snapshots: DataFrame,
    plan: DataFrame,
    as_of=None,
    strict: bool = False,
    sprints: DataFrame | None = None,
    v: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Shared base: current non-backlog row per issue and active sprint, with capacity.

    ``strict`` also matches the plan row's manager exactly.  A short list of
    sprints filters the rows where they are read; a longer one joins after the
    outdated rows are gone.
    """
    chosen = active_sprints(snapshots, as_of) if sprints is None else sprints
    listed = small_table(chosen)
    cols = [c for c in CURRENT_ISSUE_COLUMNS if c != "member_capacity"]
    rows = exclude_backlog(snapshots.select(*cols, "backlog"), v).drop("backlog")
    if listed is not None:
        rows = in_sprints(rows, listed)
        plan = in_sprints(plan.withColumnRenamed("current_sprint", "sprint_name"), listed).withColumnRenamed("sprint_name", "current_sprint")
    keys = ("issue_key", "sprint_name")
    if listed is not None:
        return newest_paired(rows, plan, keys, strict).select(*CURRENT_ISSUE_COLUMNS)
    return newest_paired(rows, plan, keys, strict, lambda left: in_sprints(left, chosen)).select(*CURRENT_ISSUE_COLUMNS)


def newest_paired(rows: DataFrame, plan: DataFrame, keys: Sequence[str], strict: bool = False,
                  narrow: Callable[[DataFrame], DataFrame] = lambda left: left) -> DataFrame:
    """Newest row per ``keys`` (issue and sprint among them) whose person is in the plan, with member_capacity.

    Rows that a newer one of the same keys and person replaces go first, then
    ``narrow`` may filter the rest, which is all that meets the plan.
    """
    order = ("execution_timestamp", *CURRENT_ISSUE_TIES)
    person = ("_person", "manager") if strict else ("_person",)
    left = narrow(pick_newest(rows.withColumn("_person", normalize_id("employee_id")), (*keys, *person), order))
    paired = (attach_capacity_strict if strict else attach_capacity)(left.drop("_person"), plan)
    return pick_newest(paired, keys, order)


def issue_details(
    snapshots: DataFrame,
    manager: str | None = None,
    by_manager: bool = False,
    flatten_lists: bool = True,
    columns: Sequence[str] = SNAPSHOT_COLUMNS,
    v: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Issue-level export: newest non-backlog row per sprint and issue, 37 columns or those asked for.

    No sprint filter and no plan join.  ``manager`` narrows to one manager
    before the pick; ``by_manager`` computes the export of every manager at
    once (the pick is then per manager, sprint and issue).  List columns
    become their elements joined by ', ' unless ``flatten_lists`` is false.
    Long texts are shuffled only when they are among ``columns``, and then at
    most one row per key and task.
    """
    rows = for_scope(exclude_backlog(snapshots, v), "manager", manager)
    keys = ("manager", "sprint_name", "issue_key") if by_manager else ("sprint_name", "issue_key")
    if set(LONG_COLUMNS) & set(columns):
        picked = pick_newest(rows, keys, full_tie_order(snapshots.columns, keys))
    else:
        picked = newest_rows(rows, keys, columns)
    return picked.select(*[join_array(c).alias(c) if flatten_lists and c in LIST_COLUMNS else F.col(c) for c in columns])
