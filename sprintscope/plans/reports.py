"""Report subjects, contexts, prompts, HTML pages and outbox rows.

A run is one table with one row per report.  Every stage is a column
expression over that table (nested member arrays, ``concat``,
``transform``, ``array_join``), so the number of scans does not grow with
the number of reports and nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import datetime as _dt

from sprintscope.config import DEFAULT_AS_OF, DEFAULT_VOCABULARY, Vocabulary
from sprintscope.functions import sqltext as Q
from sprintscope.functions import rules as R
from sprintscope.functions.text import (
    first_name,
    html_escape,
    long_date,
    number_text,
)
from sprintscope.operators.latest import current_issues
from sprintscope.operators.sprints import active_sprints, as_of_literal
from sprintscope.plans.findings import findings_from_members, verdict_columns
from sprintscope.plans.members import (
    _with_roster,
    member_allocation_figures,
    member_leaderboard,
    roster,
)
from sprintscope.session import materialize
from sprintscope.plans.teams import (
    MEMBER_KEYS,
    STRICT_MEMBER_KEYS,
    manager_figures,
    member_level,
    manager_sprint_figures,
    member_figures,
    sprint_figures,
)

KINDS = ("sprint", "manager", "manager_sprint")
SUBJECT_FORMS = {
    "sprint": "Comprehensive Sprint Performance Summary - ",
    "sprint_short": "Sprint Analysis Report for ",
    "manager": "Manager-wise Sprint Analysis Report for ",
    "manager_sprint": "Sprint Analysis Report for  ",
}

CARD_TYPE = (
    "struct<name:string,email:string,sprint_name:string,capacity:double,assigned_points:double,"
    "total_issues:bigint,completed:double,completion_rate:double>"
)


@dataclass
class Figures:
    """All figure sets of one run, derived lazily from the same base plans."""

    sprints: DataFrame
    base: DataFrame
    strict: DataFrame
    teams: DataFrame
    members: DataFrame
    managers: DataFrame
    manager_sprints: DataFrame
    leaderboard: DataFrame
    as_of: Column
    as_of_text: str
    member_rows: DataFrame

    @classmethod
    def build(cls, snapshots: DataFrame, plan: DataFrame, as_of=None,
              v: Vocabulary = DEFAULT_VOCABULARY, materialized: bool = False) -> "Figures":
        """Figure sets of one run.

        With ``materialized`` the shared bases (active sprints, current issues,
        strict base, leaderboard) are computed once into the shared checkpoint
        folder and every figure set is derived from them, as a scheduled job
        wants; otherwise everything stays one lazy plan.
        """
        sprints = active_sprints(snapshots, as_of)
        if materialized:
            sprints = materialize(sprints)
        base = current_issues(snapshots, plan, as_of, sprints=sprints, v=v)
        strict = current_issues(snapshots, plan, as_of, strict=True, sprints=sprints, v=v)
        leaderboard = member_leaderboard(snapshots, plan, as_of, v=v)
        if materialized:
            base, strict, leaderboard = materialize(base), materialize(strict), materialize(leaderboard)
        level = member_level(base, MEMBER_KEYS, v)
        strict_level = member_level(strict, STRICT_MEMBER_KEYS, v)
        ms = manager_sprint_figures(strict, plan, sprints, v, level=strict_level)
        rosters = roster(member_allocation_figures(strict, v=v, level=strict_level)).withColumnRenamed(
            "manager", "manager_name")
        return cls(
            sprints=sprints,
            base=base,
            strict=strict,
            teams=sprint_figures(base, plan, v, level=level),
            members=member_figures(base, v, level=level),
            managers=manager_figures(strict, plan, sprints, v),
            manager_sprints=_with_roster(ms, rosters, ("manager_name",)),
            leaderboard=leaderboard,
            as_of=as_of_literal(as_of),
            as_of_text=report_date_text(as_of),
            member_rows=level,
        )

    def persist(self) -> "Figures":
        """Keep the shared bases in executor memory (spilling to disk) while a job
        reads them several times; they are recomputed from the inputs if lost."""
        for df in (self.sprints, self.base, self.strict, self.leaderboard):
            df.persist()
        return self

    def unpersist(self) -> None:
        for df in (self.sprints, self.base, self.strict, self.leaderboard):
            df.unpersist()


def _has(df: DataFrame, key_col: str, other: DataFrame, other_col: str) -> DataFrame:
    present = other.select(F.col(other_col).alias("_present_key")).filter(F.col("_present_key").isNotNull()).distinct()
    return df.join(present, df[key_col] == present["_present_key"], "left").withColumn(
        "has_members", F.col("_present_key").isNotNull()
    ).drop("_present_key")


def report_subjects(fig: Figures) -> DataFrame:
    """Every report subject of the three kinds, with whether it has member rows.

    Columns: report_kind, report_key, has_members, manager, sprint_name.
    """
    null_text = F.lit(None).cast("string")
    sprint = _has(fig.teams.select("sprint_name"), "sprint_name", fig.members, "sprint_name").select(
        F.lit("sprint").alias("report_kind"), F.col("sprint_name").alias("report_key"), "has_members",
        null_text.alias("manager"), "sprint_name",
    )
    manager = _has(fig.managers.select("manager"), "manager", fig.members, "manager").select(
        F.lit("manager").alias("report_kind"), F.col("manager").alias("report_key"), "has_members",
        "manager", null_text.alias("sprint_name"),
    )
    ms = _has(fig.manager_sprints.select("manager_name", "sprint_name"), "manager_name", fig.leaderboard, "manager")
    manager_sprint = ms.select(
        F.lit("manager_sprint").alias("report_kind"),
        F.concat(F.col("manager_name"), F.lit(" | "), F.col("sprint_name")).alias("report_key"),
        "has_members", F.col("manager_name").alias("manager"), "sprint_name",
    )
    return sprint.unionByName(manager).unionByName(manager_sprint)


def reportable_teams(fig: Figures) -> DataFrame:
    return report_subjects(fig).select("report_kind", "report_key", "has_members")


def _cards(df: DataFrame, group_key: str, order: list[Column], card: Column) -> DataFrame:
    keyed = F.struct(F.struct(*order).alias("k"), card.alias("c"))
    return df.groupBy(group_key).agg(
        F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["c"]).alias("members")
    )


def _nulls_last(c: str, descending: bool = False) -> list[Column]:
    x = F.col(c)
    return [x.isNull(), -x if descending else x]


def _member_card_from_scorecard() -> Column:
    return F.struct(
        F.col("assignee").alias("name"), F.col("email"), F.col("sprint_name"),
        F.col("individual_capacity").alias("capacity"), F.col("assigned_points"),
        F.col("total_issues_count").alias("total_issues"),
        F.col("completed_issues_count").cast("double").alias("completed"),
        F.col("completion_rate"),
    ).cast(CARD_TYPE)


def _delivery(week: Column) -> list[Column]:
    """Week of the sprint (null across sprints), and points completed, in percent of those committed, and added late."""
    return [week.cast("int").alias("sprint_week"), F.col("completed_points"),
            R.point_completion_rate("completed_points", "assigned_points").alias("completed_percent"), F.col("added_points")]


def sprint_report_context(fig: Figures) -> DataFrame:
    """One row per reportable sprint: figures, formatted dates and member cards
    (ordered by assignee, email, manager; nulls last)."""
    order = _nulls_last("assignee") + _nulls_last("email") + _nulls_last("manager")
    cards = _cards(fig.members, "sprint_name", order, _member_card_from_scorecard())
    verdict, amount, pct = verdict_columns("assigned_points", "team_capacity")
    delivery = _delivery(R.sprint_week("sprint_start_date", fig.as_of))
    return fig.teams.join(cards, "sprint_name", "inner").select(
        F.lit("sprint").alias("report_kind"), F.col("sprint_name").alias("report_key"),
        F.col("sprint_name").alias("title"), F.lit(None).cast("string").alias("manager"), "sprint_name",
        long_date("sprint_start_date").alias("start_text"), long_date("sprint_end_date").alias("end_text"),
        F.lit("Team").alias("first_name"), "team_capacity", "assigned_points", "team_members_count",
        "total_issues_count", "completed_issues_count", "scope_creep", *delivery, *R.MIX_COLUMNS,
        F.col("team_completion_rate").alias("completion_rate"), "team_capacity_utilization",
        "team_allocation_status", "unused_capacity", verdict.alias("capacity_insight"),
        amount.alias("verdict_points"), pct.alias("utilization_pct"), "members",
    )


def manager_report_context(fig: Figures) -> DataFrame:
    """One row per reportable manager: figures across all active sprints and one
    card per member scorecard of that manager (one per sprint)."""
    order = _nulls_last("sprint_name") + _nulls_last("assignee") + _nulls_last("email")
    cards = _cards(fig.members.filter(F.col("manager").isNotNull()), "manager", order, _member_card_from_scorecard())
    verdict, amount, pct = verdict_columns("assigned_points", "team_capacity")
    delivery = _delivery(F.lit(None))
    return fig.managers.join(cards, "manager", "inner").select(
        F.lit("manager").alias("report_kind"), F.col("manager").alias("report_key"),
        F.col("manager").alias("title"), "manager", F.lit(None).cast("string").alias("sprint_name"),
        F.lit("").alias("start_text"), F.lit("").alias("end_text"), first_name("manager").alias("first_name"),
        "team_capacity", "assigned_points", "team_members_count", "total_issues_count",
        "completed_issues_count", F.lit(0).cast("bigint").alias("scope_creep"), *delivery, *R.MIX_COLUMNS,
        F.col("team_completion_rate").alias("completion_rate"), "team_capacity_utilization",
        "team_allocation_status", "unused_capacity", verdict.alias("capacity_insight"),
        amount.alias("verdict_points"), pct.alias("utilization_pct"), "members",
    )


LEADER_CARD_TYPE = (
    "struct<assignee:string,email:string,capacity:double,story_points:double,"
    "completed_story_points:double,completion_rate:double>"
)


def leaderboard_lists(leaderboard: DataFrame) -> DataFrame:
    """Per manager: leaderboard rows by completion rate descending, then assignee, email."""
    order = _nulls_last("completion_rate", descending=True) + _nulls_last("assignee") + _nulls_last("email")
    card = F.struct("assignee", "email", "capacity", "story_points", "completed_story_points",
                    "completion_rate").cast(LEADER_CARD_TYPE)
    return _cards(leaderboard.filter(F.col("manager").isNotNull()), "manager", order, card)


def manager_sprint_report_context(fig: Figures) -> DataFrame:
    """One row per reportable manager and sprint with the manager's leaderboard."""
    lists = leaderboard_lists(fig.leaderboard).withColumnRenamed("manager", "manager_name")
    verdict, _, _ = verdict_columns("assigned_points", "team_capacity")
    return fig.manager_sprints.join(lists, "manager_name", "inner").select(
        "manager_name", "sprint_name", long_date("sprint_start_date").alias("start_text"),
        long_date("sprint_end_date").alias("end_text"), first_name("manager_name").alias("first_name"),
        "team_capacity", "assigned_points", "team_efficiency", "team_capacity_utilization",
        "team_allocation_status", "unused_capacity", "overallocated_individuals",
        verdict.alias("capacity_insight"), "members",
    )


def manager_sprint_report_rows(fig: Figures) -> DataFrame:
    """The manager-and-sprint context in the common report shape used for rendering."""
    lists = leaderboard_lists(fig.leaderboard).withColumnRenamed("manager", "manager_name")
    verdict, amount, pct = verdict_columns("assigned_points", "team_capacity")
    cards = F.transform(
        F.col("members"),
        lambda m: F.struct(
            m["assignee"].alias("name"), m["email"].alias("email"), F.lit(None).cast("string").alias("sprint_name"),
            m["capacity"].alias("capacity"), m["story_points"].alias("assigned_points"),
            F.lit(None).cast("bigint").alias("total_issues"), m["completed_story_points"].alias("completed"),
            m["completion_rate"].alias("completion_rate"),
        ),
    ).cast(f"array<{CARD_TYPE}>")
    delivery = _delivery(R.sprint_week("sprint_start_date", fig.as_of))
    return fig.manager_sprints.join(lists, "manager_name", "inner").select(
        F.lit("manager_sprint").alias("report_kind"),
        F.concat(F.col("manager_name"), F.lit(" | "), F.col("sprint_name")).alias("report_key"),
        F.concat(F.col("sprint_name"), F.lit(" - "), F.col("manager_name")).alias("title"),
        F.col("manager_name").alias("manager"), "sprint_name",
        long_date("sprint_start_date").alias("start_text"), long_date("sprint_end_date").alias("end_text"),
        first_name("manager_name").alias("first_name"), "team_capacity", "assigned_points",
        "team_members_count", "total_issues_count", "completed_issues_count",
        F.lit(0).cast("bigint").alias("scope_creep"), *delivery, *R.MIX_COLUMNS,
        F.col("team_efficiency").alias("completion_rate"), "team_capacity_utilization",
        "team_allocation_status", "unused_capacity", verdict.alias("capacity_insight"),
        amount.alias("verdict_points"), pct.alias("utilization_pct"), cards.alias("members"),
        "overallocated_individuals",
    )


def report_rows(fig: Figures, kind: str, v: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Contexts of one report kind in the common shape (roster empty where absent)."""
    if kind == "sprint":
        df = sprint_report_context(fig)
    elif kind == "manager":
        df = manager_report_context(fig)
    elif kind == "manager_sprint":
        return manager_sprint_report_rows(fig)
    else:
        raise ValueError(f"unknown report kind {kind!r}")
    empty = F.struct(F.lit(0).cast("bigint").alias("count"), F.array().cast("array<string>").alias("names"))
    return df.withColumn("overallocated_individuals", empty)


# Member table and prompts ----------------------------------------------------

TABLE_FIELDS = (
    ("name", "name", False),
    ("capacity", "capacity", True),
    ("assigned", "assigned_points", True),
    ("issues", "total_issues", True),
    ("completed", "completed", True),
    ("rate", "completion_rate", True),
)


def _cell(var: str, field: str, numeric: bool) -> str:
    return Q.num(f"{var}.{field}") if numeric else f"coalesce({var}.{field}, '')"


def members_text_sql(members: str = "members") -> str:
    """SQL of the aligned plain-text member table with a header line.

    Every column is right-aligned to its widest cell (header included),
    columns are separated by two spaces, lines carry no trailing spaces and
    are joined by line feeds.  The widths are computed once per table and
    bound to ``w`` through a one-element ``transform``.
    """
    widths = ", ".join(
        f"greatest({len(h)}, coalesce(array_max(transform({members}, m -> length({_cell('m', f, n)}))), 0))"
        for h, f, n in TABLE_FIELDS
    )

    def line(cells):
        padded = ", ".join(f"lpad({c}, w[{i}], ' ')" for i, c in enumerate(cells))
        return f"regexp_replace(concat_ws('  ', {padded}), ' +$', '')"

    header = line([Q.lit(h) for h, _, _ in TABLE_FIELDS])
    body = f"transform({members}, m -> {line([_cell('m', f, n) for _, f, n in TABLE_FIELDS])})"
    table = f"array_join(concat(array({header}), {body}), {Q.lit(chr(10))})"
    return f"element_at(transform(array(array({widths})), w -> {table}), 1)"


def members_text(members: str = "members") -> Column:
    """The aligned member table of the array column ``members``."""
    return F.expr(members_text_sql(members))


def members_text_table(reports: DataFrame) -> DataFrame:
    return reports.select("report_kind", "report_key", members_text().alias("text"))


PROMPT_INTRO = (
    "You are reviewing the delivery health of an agile team. The figures below were computed "
    "from the issue tracker and the capacity plan."
)
PROMPT_REQUEST = (
    "Write four sections titled Key Performance Insights, Areas of Strength & Concern, "
    "Actionable Recommendations and Team Optimization Suggestions. Use short HTML (h3, p, ul, li, b) "
    "and put the whole answer inside <html_output> and </html_output> tags."
)


def prompt_sql(rate_basis: str = "issues", report_date: str = "") -> str:
    """SQL of the commentary prompt over a report row in the common shape."""
    rate_label = (
        "Completion rate (done points per assigned point, %)" if rate_basis == "points"
        else "Completion rate (done issues per assigned point, %)"
    )

    def line(label, value):
        return f"{Q.lit(label + ': ')}, {value}, {Q.lit(chr(10))}"

    lines = [
        Q.lit(PROMPT_INTRO + "\n\n".replace("\\n", chr(10))),
        line("Sprint name", "coalesce(sprint_name, '')"),
        line("Sprint start date", "coalesce(start_text, '')"),
        line("Report date", Q.lit(report_date)),
        line("Sprint week", "coalesce(cast(sprint_week AS string), '')"),
        line("Team capacity (points)", Q.num("team_capacity")),
        line("Assigned points", Q.num("assigned_points")),
        line("Completed points", Q.num("completed_points")),
        line("Completed points per committed point (%)", Q.num("completed_percent")),
        line("Points added after day 5", Q.num("added_points")),
        line("Team members", Q.num("team_members_count")),
        line("Issues", Q.num("total_issues_count")),
        line("Completed issues", Q.num("completed_issues_count")),
        line("Scope creep (issues added after day 5)", Q.num("scope_creep")),
        line("High priority issues", Q.num("high_priority_count")),
        line("Medium priority issues", Q.num("medium_priority_count")),
        line("Low priority issues", Q.num("low_priority_count")),
        line("Stories", Q.num("stories_count")),
        line("Tasks", Q.num("tasks_count")),
        line("Bugs", Q.num("bugs_count")),
        line("Other issue types", Q.num("others_count")),
        line(rate_label, Q.num("completion_rate")),
        line("Capacity utilisation (%)", Q.num("team_capacity_utilization")),
        line("Allocation status", "coalesce(team_allocation_status, '')"),
        line("Unused capacity (points)", Q.num("unused_capacity")),
        Q.lit(chr(10) + "Team members:" + chr(10)),
        members_text_sql(),
        Q.lit(chr(10) + chr(10) + PROMPT_REQUEST),
    ]
    return "concat(" + ", ".join(lines) + ")"


def insight_prompts(reports: DataFrame, rate_basis: str = "issues", report_date: str | None = None) -> DataFrame:
    """The commentary prompt per report row."""
    date_text = report_date if report_date is not None else report_date_text(None)
    return reports.select("report_kind", "report_key", F.expr(prompt_sql(rate_basis, date_text)).alias("prompt"))


def report_date_text(as_of) -> str:
    value = DEFAULT_AS_OF if as_of is None else as_of
    if isinstance(value, str):
        return value
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return value.strftime("%Y-%m-%d %H:%M:%S UTC")


# HTML ---------------------------------------------------------------------

PAGE_STYLE = (
    "body{font-family:Arial,sans-serif;color:#222;margin:0;padding:24px;background:#f6f7f9}"
    ".card{background:#fff;border-radius:6px;padding:16px;margin-bottom:16px}"
    ".figs td{padding:8px 16px;text-align:center}.fig{font-size:22px;font-weight:bold}"
    ".bar{background:#e4e7eb;border-radius:4px;height:14px;width:100%}"
    ".fill{background:#3b82f6;height:14px;border-radius:4px}"
    ".danger{color:#b91c1c}.warning{color:#b45309}.success{color:#047857}"
    "table.members td{vertical-align:top;width:50%;padding:6px}"
)


def _figure_cell(label: str, value: str) -> str:
    return ", ".join([Q.lit('<td><div class="fig">'), value, Q.lit("</div><div>" + label + "</div></td>")])


def _breakdown(title: str, items: list[tuple[str, str]]) -> str:
    rows = [", ".join([Q.lit("<tr><td>" + label + "</td><td>"), Q.num(c), Q.lit("</td></tr>")]) for label, c in items]
    return ", ".join([Q.lit('<div class="card"><h3>' + title + "</h3><table>"), *rows, Q.lit("</table></div>")])


def card_sql(m: str) -> str:
    """SQL of one member card for the struct expression ``m``."""
    width = f"CASE WHEN {m}.capacity > 0 THEN least(coalesce({m}.assigned_points, 0D) / {m}.capacity * 100D, 100D) ELSE 0D END"
    return Q.concat(
        Q.lit('<div class="card"><b>'), Q.esc(Q.display(f"{m}.name")), Q.lit("</b>"),
        f"CASE WHEN {m}.sprint_name IS NOT NULL THEN concat(' <small>', {Q.esc(f'{m}.sprint_name')}, '</small>') ELSE '' END",
        Q.lit("<br><small>"), Q.esc(f"{m}.email"), Q.lit("</small>"),
        Q.lit("<div>Capacity: "), Q.num(f"{m}.capacity"), Q.lit(" &middot; Assigned: "), Q.num(f"{m}.assigned_points"),
        Q.lit(" &middot; Issues: "), Q.num(f"{m}.total_issues"),
        Q.lit(" &middot; Completed: "), Q.num(f"{m}.completed"),
        Q.lit(" &middot; Rate: "), Q.num(f"{m}.completion_rate"), Q.lit("</div>"),
        Q.lit('<div class="bar"><div class="fill" style="width:'), Q.num(f"round({width}, 1)"),
        Q.lit('%"></div></div></div>'),
    )


def member_grid_sql(members: str = "members") -> str:
    """Member cards two to a row."""
    n = f"size({members})"
    pairs = f"CASE WHEN {n} > 0 THEN sequence(0, CAST(ceil({n} / 2) AS INT) - 1) ELSE CAST(array() AS ARRAY<INT>) END"
    left = card_sql(f"element_at({members}, i * 2 + 1)")
    right = f"CASE WHEN i * 2 + 2 <= {n} THEN {card_sql(f'element_at({members}, i * 2 + 2)')} ELSE '' END"
    row = Q.concat(Q.lit("<tr><td>"), left, Q.lit("</td><td>"), right, Q.lit("</td></tr>"))
    return Q.concat(Q.lit('<table class="members">'), f"array_join(transform({pairs}, i -> {row}), '')", Q.lit("</table>"))


def member_grid(members: str = "members") -> Column:
    return F.expr(member_grid_sql(members))


def page_sql(rate_label: str = "Done issues per point") -> str:
    util = "team_capacity_utilization"
    bar = f"coalesce(CASE WHEN {util} IS NULL THEN NULL ELSE least({util}, 100D) END, 0D)"
    band = "CASE WHEN completion_rate < 70 THEN 'danger' WHEN completion_rate < 90 THEN 'warning' ELSE 'success' END"
    roster = (
        "CASE WHEN overallocated_individuals.count > 0 THEN concat("
        + Q.lit('<div class="card"><h3>Overallocated members</h3><p>') + ", "
        + "array_join(transform(overallocated_individuals.names, x -> " + Q.esc("x") + "), ', '), "
        + Q.lit("</p></div>") + ") ELSE '' END"
    )
    dates = (
        f"CASE WHEN start_text <> '' THEN concat('<div>', {Q.esc('start_text')}, ' &ndash; ', {Q.esc('end_text')}, "
        "'</div>') ELSE '' END"
    )
    parts = [
        Q.lit(f'<!DOCTYPE html><html><head><meta charset="utf-8"><style>{PAGE_STYLE}</style></head><body>'),
        Q.lit('<div class="card"><h2>Sprint Performance Report: '), Q.esc("title"), Q.lit("</h2>"), dates,
        Q.lit("<p>Hello "), Q.esc("first_name"), Q.lit(",</p></div>"),
        Q.lit('<div class="card"><table class="figs"><tr>'),
        _figure_cell("Team capacity", Q.num("team_capacity")),
        _figure_cell("Assigned points", Q.num("assigned_points")),
        Q.lit('<td><div class="fig '), band, Q.lit('">'), Q.num("completion_rate"),
        Q.lit(f"%</div><div>{rate_label}</div></td>"),
        _figure_cell("Capacity utilisation", f"concat({Q.num(util)}, '%')"),
        Q.lit("</tr></table>"),
        Q.lit('<div class="bar"><div class="fill" style="width:'), Q.num(bar), Q.lit('%"></div></div>'),
        Q.lit("<p>Allocation: <b>"), Q.esc("team_allocation_status"), Q.lit("</b> &middot; Unused capacity: "),
        Q.num("unused_capacity"), Q.lit(" &middot; Capacity verdict: "), Q.esc("capacity_insight"), Q.lit("</p></div>"),
        _breakdown("Priority", [("High", "high_priority_count"), ("Medium", "medium_priority_count"),
                                ("Low", "low_priority_count")]),
        _breakdown("Issue types", [("Stories", "stories_count"), ("Tasks", "tasks_count"), ("Bugs", "bugs_count"),
                                   ("Other", "others_count")]),
        _breakdown("Delivery", [("Team members", "team_members_count"), ("Issues", "total_issues_count"),
                                ("Completed issues", "completed_issues_count"), ("Scope creep", "scope_creep")]),
        roster,
        Q.lit('<div class="card"><h3>Team members</h3>'), member_grid_sql(), Q.lit("</div>"),
        Q.lit('<div class="card"><h3>Insights</h3>'), Q.safe("commentary"), Q.lit("</div>"),
        Q.lit("</body></html>"),
    ]
    return "concat(" + ", ".join(parts) + ")"


def render_report(reports: DataFrame, answers: DataFrame, rate_label: str = "Done issues per point") -> DataFrame:
    """HTML page per report row joined with its commentary.

    Data values are escaped; the commentary keeps only simple formatting
    tags, so no script or attribute from the model survives.
    """
    joined = reports.join(answers.select("report_kind", "report_key", "commentary"),
                          ["report_kind", "report_key"], "left")
    return joined.select("report_kind", "report_key", F.expr(page_sql(rate_label)).alias("html"))


ADVICE = (
    "<ul><li>Review work in progress at the mid-sprint check-in.</li>"
    "<li>Rebalance points from overallocated members to those with spare capacity.</li>"
    "<li>Agree on the scope of new issues before they enter a running sprint.</li></ul>"
)


def render_rule_report(fig: Figures) -> DataFrame:
    """HTML page per sprint without a model: greeting, verdict, observations, advice.

    The greeting names the first word of the manager holding most of the
    sprint's current issues (ties to the name sorting first).
    """
    teams = fig.teams
    verdict, amount, pct = verdict_columns("assigned_points", "team_capacity")
    lead = (
        fig.base.filter(F.col("manager").isNotNull()).groupBy("sprint_name", "manager").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("sprint_name").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("manager").alias("m"))).alias("lead"))
    )
    notes = findings_from_members(fig.member_rows, teams)
    note_text = F.when(
        F.col("kind") == "team_overallocated", F.lit("The team is allocated above its capacity.")
    ).when(
        F.col("kind") == "team_unused_capacity", F.lit("The team is allocated well below its capacity.")
    ).otherwise(F.concat(html_escape(F.col("member")), F.lit(" is at "),
                         F.coalesce(number_text(F.col("percent_of_capacity")), F.lit("")),
                         F.lit("% of their capacity.")))
    listed = notes.groupBy("sprint_name").agg(
        F.array_join(F.array_sort(F.collect_list(note_text)), "</li><li>").alias("notes")
    )
    page = teams.join(lead, "sprint_name", "left").join(listed, "sprint_name", "left").select(
        "sprint_name",
        F.concat(
            F.lit(f"<!DOCTYPE html><html><head><meta charset=\"utf-8\"><style>{PAGE_STYLE}</style></head><body>"),
            F.lit("<div class=\"card\"><h2>Sprint Report: "), html_escape(F.col("sprint_name")), F.lit("</h2>"),
            F.lit("<p>Hello "), html_escape(F.coalesce(first_name(F.col("lead.m")), F.lit("Team"))), F.lit(",</p>"),
            F.lit("<p>Capacity verdict: <b>"), verdict, F.lit("</b>"),
            F.when(amount > 0, F.concat(F.lit(" by "), number_text(amount), F.lit(" points"))).otherwise(F.lit("")),
            F.lit(" &middot; utilisation "), F.coalesce(number_text(pct), F.lit("n/a")), F.lit("%</p></div>"),
            F.lit("<div class=\"card\"><h3>Key observations</h3>"),
            F.when(F.col("notes").isNotNull(), F.concat(F.lit("<ul><li>"), F.col("notes"), F.lit("</li></ul>")))
            .otherwise(F.lit("<p>No findings.</p>")),
            F.lit("</div><div class=\"card\"><h3>Advice</h3>"), F.lit(ADVICE), F.lit("</div></body></html>"),
        ).alias("html"),
    )
    return page


def subject_line(kind_col: str = "report_kind", short_sprint_subject: bool = False) -> Column:
    k = F.col(kind_col)
    sprint_prefix = SUBJECT_FORMS["sprint_short" if short_sprint_subject else "sprint"]
    return (
        F.when(k == "sprint", F.concat(F.lit(sprint_prefix), F.col("sprint_name")))
        .when(k == "manager", F.concat(F.lit(SUBJECT_FORMS["manager"]), F.col("manager")))
        .otherwise(F.concat(F.lit(SUBJECT_FORMS["manager_sprint"]), F.col("sprint_name"), F.lit(" - "), F.col("manager")))
    )


def build_outbox(pages: DataFrame, recipients: DataFrame, run_date, sender: str,
                 short_sprint_subject: bool = False) -> DataFrame:
    """Outbox rows: one per subject with recipients and a rendered body."""
    joined = recipients.join(pages, ["report_kind", "report_key"], "inner")
    return joined.select(
        F.lit(run_date).cast("date").alias("run_date"), "report_kind", "report_key",
        F.lit(sender).alias("sender"), "recipients",
        subject_line(short_sprint_subject=short_sprint_subject).alias("subject"), "html",
    )


OUTCOMES = ("written", "no_recipients", "no_members", "found")


def run_summary(subjects_with_recipients: DataFrame) -> DataFrame:
    """Counts of subjects found, written and skipped by reason, per report kind.

    Input: every subject with ``has_members`` and its (possibly empty)
    ``recipients``.  Outcomes with no subject are listed with 0.
    """
    outcome = (
        F.when(F.size(F.coalesce(F.col("recipients"), F.array().cast("array<string>"))) == 0, F.lit("no_recipients"))
        .when(~F.col("has_members"), F.lit("no_members"))
        .otherwise(F.lit("written"))
    )
    counted = subjects_with_recipients.select("report_kind", outcome.alias("outcome")).groupBy("report_kind").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES[:3]], F.count(F.lit(1)).alias("found")
    )
    spark = subjects_with_recipients.sparkSession
    kinds = spark.createDataFrame([(k,) for k in KINDS], "report_kind string")
    full = kinds.join(counted, "report_kind", "left")
    stacked = full.select(
        "report_kind",
        F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"),
                                     F.coalesce(F.col(o), F.lit(0)).cast("bigint").alias("report_count"))
                            for o in OUTCOMES])).alias("r"),
    )
    return stacked.select("report_kind", "r.outcome", "r.report_count")
