"""Report contexts: everything that one report and its commentary prompt show, in one row.

Each figure comes unchanged from the figure sets of the run, so a context can
be checked against them; member cards keep the columns of the scorecards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary
from sprintscope.functions import rules as R
from sprintscope.functions.text import first_name, long_date
from sprintscope.plans.findings import verdict_columns
from sprintscope.plans.reports import Figures, _cards, _nulls_last

SCORES = ("individual_capacity", "assigned_points", "total_issues_count", "completed_issues_count", "completion_rate")
TEAM = ("team_completion_rate", "team_capacity_utilization", "team_allocation_status", "unused_capacity")


def sprint_contexts(fig: Figures, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One row per sprint that has member rows: dates, week, team figures, delivery, verdict and members."""
    order = _nulls_last("assignee") + _nulls_last("email") + _nulls_last("manager")
    cards = _cards(fig.members, "sprint_name", order, F.struct("assignee", "email", "manager", *SCORES))
    verdict, _, _ = verdict_columns("assigned_points", "team_capacity", v)
    return fig.teams.join(cards, "sprint_name").select(
        "sprint_name", long_date("sprint_start_date").alias("start_text"), long_date("sprint_end_date").alias("end_text"),
        R.sprint_week("sprint_start_date", fig.as_of).alias("sprint_week"), "team_capacity", "assigned_points",
        "completed_points", R.point_completion_rate("completed_points", "assigned_points").alias("completion_ratio"),
        "added_points", "team_members_count", "total_issues_count",
        "completed_issues_count", "scope_creep", *R.MIX_COLUMNS, *TEAM, verdict.alias("capacity_insight"), "members")


def manager_contexts(fig: Figures, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One row per manager that has member rows: team figures, delivered points, verdict and a card per scorecard."""
    order = _nulls_last("sprint_name") + _nulls_last("assignee") + _nulls_last("email")
    cards = _cards(fig.members.where("manager is not null"), "manager", order, F.struct("sprint_name", "assignee", "email", *SCORES))
    verdict, _, _ = verdict_columns("assigned_points", "team_capacity", v)
    return fig.managers.join(cards, "manager").select(
        "manager", first_name("manager").alias("first_name"), "team_capacity", "assigned_points", "completed_points",
        R.point_completion_rate("completed_points", "assigned_points").alias("completion_ratio"), "team_members_count",
        "total_issues_count", "completed_issues_count", *R.MIX_COLUMNS, *TEAM, verdict.alias("capacity_insight"), "members")
