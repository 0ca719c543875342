"""Every query as a function of (spark, folder) with default parameters.

``folder`` holds the five input tables as ``<name>.parquet``
(issue_snapshots, capacity_plan, routing_rules, manager_contacts,
model_replies).  Defaults: report instant 2025-02-05 00:00 UTC, all
managers, the sprints active at that instant wherever a query takes a
list of sprints.  Jobs that write tables put them in a fresh folder below
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintscope.operators import capacity as C
from sprintscope.operators import filters as FL
from sprintscope.operators import latest as L
from sprintscope.operators import replies as RP
from sprintscope.operators import routing as RT
from sprintscope.operators import sprints as S
from sprintscope.plans import contexts as CX
from sprintscope.plans import details as D
from sprintscope.plans import digest as DG
from sprintscope.plans import findings as FD
from sprintscope.plans import handouts as HO
from sprintscope.plans import history as H
from sprintscope.plans import jobs as J
from sprintscope.plans import members as M
from sprintscope.plans import progress as PG
from sprintscope.plans import reconciliation as RC
from sprintscope.plans import releases as RL
from sprintscope.plans import reports as RE
from sprintscope.plans import teams as TM
from sprintscope.session import apply_settings, work_dir
from sprintscope.sources import ingest as IN
from sprintscope.sources.tables import read_inputs
from sprintscope.streaming import latest as SL
from sprintscope.streaming import metrics as SM

RUN_DATE = _dt.date(2025, 2, 5)
SENDER = "sprint-reports@example.com"
DEFAULT_ADDRESS = "delivery-leads@example.com"
# Names used by the sprint-list selection: an existing shared sprint, a case
# variant, a repeat and a name that occurs nowhere.
LISTED_SPRINTS = ("PLAT_2025_S05", "plat_2025_s05", "PLAT_2025_S05", "NO_SUCH_SPRINT")


def _inputs(spark: SparkSession, folder: str):
    return read_inputs(apply_settings(spark), folder)


def _sp(spark, folder):
    d = _inputs(spark, folder)
    return d["snapshots"], d["plan"]


# Base tables and operators ------------------------------------------------

def current_issues(spark, folder):
    """Current non-backlog row of each issue in each active sprint, with the assignee's planned capacity."""
    s, p = _sp(spark, folder)
    return L.current_issues(s, p)


def current_issues_strict(spark, folder):
    """As current_issues, pairing a plan row only when it names the snapshot's manager exactly."""
    s, p = _sp(spark, folder)
    return L.current_issues(s, p, strict=True)


def latest_snapshot(spark, folder):
    """Newest extract row per issue and sprint over all rows."""
    s, _ = _sp(spark, folder)
    return L.latest_snapshot(s)


def issue_details(spark, folder):
    """Issue-level export: newest non-backlog row per sprint and issue, list columns joined into text."""
    s, _ = _sp(spark, folder)
    return L.issue_details(s)


def active_sprints(spark, folder):
    """Sprints with any row ending after the report instant."""
    s, _ = _sp(spark, folder)
    return S.active_sprints(s)


def named_sprints(spark, folder):
    """Listed sprint names that occur in the snapshots."""
    s, _ = _sp(spark, folder)
    return S.named_sprints(s, list(LISTED_SPRINTS))


def in_sprints(spark, folder):
    """Snapshot rows of the active sprints, each row once."""
    s, _ = _sp(spark, folder)
    return S.in_sprints(s, S.sprint_list(S.active_sprints(s))).select(
        "issue_key", "sprint_name", "execution_timestamp", "backlog", "story_points")


def most_recent_sprint(spark, folder):
    """The sprint with the latest end date."""
    s, _ = _sp(spark, folder)
    return S.most_recent_sprint(s)


def exclude_backlog(spark, folder):
    """Sprint work only: rows whose backlog flag is exactly N."""
    s, _ = _sp(spark, folder)
    return FL.exclude_backlog(s).select(
        "issue_key", "sprint_name", "execution_timestamp", "backlog", "status", "story_points")


def assigned_rows(spark, folder):
    """Rows whose assignee is neither null nor empty."""
    s, _ = _sp(spark, folder)
    return FL.assigned_rows(s).select("issue_key", "sprint_name", "execution_timestamp", "assignee", "manager")


def distinct_versions(spark, folder):
    """Distinct (issue, sprint, assignee, email, points, status) tuples."""
    s, _ = _sp(spark, folder)
    return FL.distinct_versions(s)


def attach_capacity(spark, folder):
    """Each snapshot row with its assignee's largest planned capacity for the sprint."""
    s, p = _sp(spark, folder)
    return C.attach_capacity(s, p).select(
        "issue_key", "sprint_name", "execution_timestamp", "employee_id", "manager", "member_capacity")


def attach_capacity_strict(spark, folder):
    """As attach_capacity, also matching the manager exactly."""
    s, p = _sp(spark, folder)
    return C.attach_capacity_strict(s, p).select(
        "issue_key", "sprint_name", "execution_timestamp", "employee_id", "manager", "member_capacity")


def attach_org(spark, folder):
    """Snapshot rows paired with raw plan rows: manager, reporting line and capacity from the plan."""
    s, p = _sp(spark, folder)
    return C.attach_org(s, p).select(
        "issue_key", "sprint_name", "execution_timestamp", "employee_id", "manager", "associate_director",
        "director", "senior_director", "capacity")


def member_capacity(spark, folder):
    """Largest planned capacity and plan-row count per person and sprint."""
    _, p = _sp(spark, folder)
    return C.member_capacity(p)


def team_capacity(spark, folder):
    """Planned capacity per manager and active sprint over raw plan rows."""
    s, p = _sp(spark, folder)
    return TM.team_capacity_by_manager(s, p)


def distinct_capacity(spark, folder):
    """Sum of the distinct capacity values per manager over the active sprints."""
    s, p = _sp(spark, folder)
    return M.distinct_capacity_query(s, p, S.active_sprints(s))


# Team and member figures --------------------------------------------------

def sprint_metrics(spark, folder):
    """Health of each active sprint: capacity, points, counts, scope creep, mix, rates, allocation."""
    s, p = _sp(spark, folder)
    return TM.sprint_metrics(s, p)


def sprint_metrics_points_rate(spark, folder):
    """Sprint health with completion as done points over assigned points."""
    s, p = _sp(spark, folder)
    return TM.sprint_metrics_points_rate(s, p)


def manager_metrics(spark, folder):
    """Each manager's team across all active sprints."""
    s, p = _sp(spark, folder)
    return TM.manager_metrics(s, p)


def manager_sprint_metrics(spark, folder):
    """Each manager's team in each active sprint, with the overallocated roster."""
    s, p = _sp(spark, folder)
    return M.manager_sprint_metrics(s, p)


def manager_sprint_members_per_sprint(spark, folder):
    """Manager-and-sprint figures with the roster computed within each sprint."""
    s, p = _sp(spark, folder)
    return M.manager_sprint_members_per_sprint(s, p)


def member_sprint_metrics(spark, folder):
    """Scorecard per sprint, assignee, email and manager."""
    s, p = _sp(spark, folder)
    return TM.member_sprint_metrics(s, p)


def member_allocation(spark, folder):
    """Per manager and member across active sprints: capacity, points, rate and allocation status."""
    s, p = _sp(spark, folder)
    return M.member_allocation(s, p)


def overallocated_roster(spark, folder):
    """Per manager: count and names of overallocated members."""
    s, p = _sp(spark, folder)
    return M.overallocated_roster(s, p).select("manager", "overallocated_count", "overallocated_names")


def member_leaderboard(spark, folder):
    """Members of every manager ranked by point completion over distinct versions."""
    s, p = _sp(spark, folder)
    return M.member_leaderboard(s, p)


def member_leaderboard_latest(spark, folder):
    """Member leaderboard counting each issue once, from its newest version."""
    s, p = _sp(spark, folder)
    return M.member_leaderboard_latest(s, p)


def manager_sprint_nested(spark, folder):
    """Manager and sprint figures for the active sprints with members nested best rate first."""
    s, p = _sp(spark, folder)
    return M.manager_sprint_nested(s, p, S.active_sprints(s))


def approx_team_counts(spark, folder):
    """Sketch-based distinct member and issue counts per active sprint."""
    s, p = _sp(spark, folder)
    return TM.approx_team_counts(s, p)


# Issue export facts -------------------------------------------------------

def assignee_rollup(spark, folder):
    """Per assignee over the issue export: keys, points, capacity, carried-over count, issues."""
    s, _ = _sp(spark, folder)
    return D.assignee_rollup_query(s)


def sprint_totals(spark, folder):
    """Per sprint over the issue export: points, issues, capacity counting each assignee once."""
    s, _ = _sp(spark, folder)
    return D.sprint_totals_query(s)


def status_distribution(spark, folder):
    """Issue count per sprint and raw status."""
    s, _ = _sp(spark, folder)
    return D.status_distribution(s)


def priority_distribution(spark, folder):
    """Issue count per sprint and raw priority."""
    s, _ = _sp(spark, folder)
    return D.priority_distribution(s)


def spillover_summary(spark, folder):
    """Issues carried over from earlier sprints, per sprint."""
    s, _ = _sp(spark, folder)
    return D.spillover_summary_query(s)


def label_summary(spark, folder):
    """Sorted distinct labels per sprint."""
    s, _ = _sp(spark, folder)
    return D.label_summary_query(s)


def blocked_issues(spark, folder):
    """Issues on hold per sprint and issue type: count, points and keys."""
    s, _ = _sp(spark, folder)
    return D.blocked_issues_query(s)


def primary_component(spark, folder):
    """Most frequent component per sprint."""
    s, _ = _sp(spark, folder)
    return D.primary_component_query(s)


# Findings -----------------------------------------------------------------

def delivery_summary(spark, folder):
    """Committed against completed points, added points and bugs per story, per active sprint."""
    s, p = _sp(spark, folder)
    return FD.delivery_summary(s, p)


def top_workloads(spark, folder):
    """The three members with the most assigned points in each active sprint."""
    s, p = _sp(spark, folder)
    return FD.top_workloads_query(s, p)


def completion_bands(spark, folder):
    """Completion band, capped utilisation bar and widest member bar per sprint."""
    s, p = _sp(spark, folder)
    return FD.completion_bands(s, p)


def capacity_verdicts(spark, folder):
    """Rule-based capacity verdict per sprint, with utilisation to one decimal."""
    s, p = _sp(spark, folder)
    return FD.capacity_verdicts(s, p)


def key_observations(spark, folder):
    """Team and member findings per sprint."""
    s, p = _sp(spark, folder)
    return FD.key_observations(s, p)


def sprint_week(spark, folder):
    """Week of each active sprint that holds the report date."""
    s, p = _sp(spark, folder)
    return FD.sprint_week(s, p)


# History and checks --------------------------------------------------------

def issue_history_build(spark, folder):
    """Change history of every issue and sprint, written as a table: one row per period of equal state."""
    s, _ = _sp(spark, folder)
    return H.issue_history_build(s, f"{work_dir(spark, 'issue_history')}/history")


def time_in_status(spark, folder):
    """Bottlenecks: hours that each sprint's issues spent in each status."""
    s, _ = _sp(spark, folder)
    return H.time_in_status(s)


def weekly_progress_run(spark, folder):
    """Every sprint's figures as they stood at the end of each of its weeks, kept as a table."""
    s, p = _sp(spark, folder)
    return PG.weekly_progress_run(s, p, f"{work_dir(spark, 'weekly_progress')}/weeks")


def sprint_closeout_run(spark, folder):
    """Work committed, added, removed, completed and carried over in each finished sprint, with a table of the issues."""
    s, _ = _sp(spark, folder)
    return PG.sprint_closeout_run(s, f"{work_dir(spark, 'sprint_closeout')}/issues")


def epic_release_progress(spark, folder):
    """Work done, open, blocked and not yet scheduled of every epic and release."""
    s, _ = _sp(spark, folder)
    return RL.epic_release_progress(s)


def manager_handout_run(spark, folder):
    """Each manager's leaderboard in report order, written as files of its own."""
    s, p = _sp(spark, folder)
    return HO.manager_handout_run(s, p, f"{work_dir(spark, 'handouts')}/managers")


def plan_reconciliation(spark, folder):
    """People and sprints on which tracker and capacity plan disagree, with the issues reports leave out."""
    s, p = _sp(spark, folder)
    return RC.plan_reconciliation(s, p)


# Routing, replies and report stages ----------------------------------------

def route_by_pattern(spark, folder):
    """Recipients of each active sprint from the first matching routing rule."""
    d = _inputs(spark, folder)
    return RT.route_by_pattern(S.active_sprints(d["snapshots"]), d["rules"])


def _figures(spark, folder):
    d = _inputs(spark, folder)
    return d, RE.Figures.build(d["snapshots"], d["plan"])


def resolve_recipients(spark, folder):
    """Final recipient list of every report subject that gets a report."""
    d, fig = _figures(spark, folder)
    resolved = J.subjects_with_recipients(fig, d["rules"], d["contacts"], None, DEFAULT_ADDRESS)
    return resolved.filter(F.col("has_members") & (F.size("recipients") > 0)).select(
        "report_kind", "report_key", "recipients")


def run_summary(spark, folder):
    """Subjects found, written and skipped by reason, per report kind."""
    d, fig = _figures(spark, folder)
    return RE.run_summary(J.subjects_with_recipients(fig, d["rules"], d["contacts"], None, DEFAULT_ADDRESS))


def reportable_teams(spark, folder):
    """Every report subject of the three kinds and whether it has member rows."""
    _, fig = _figures(spark, folder)
    return RE.reportable_teams(fig)


def extract_tagged(spark, folder):
    """Answer text and extracted commentary of every logged model reply."""
    d = _inputs(spark, folder)
    return RP.extract_replies(d["replies"])


def insight_answers(spark, folder):
    """Answer and commentary of the last logged reply of each report."""
    d = _inputs(spark, folder)
    return RP.insight_answers(d["replies"])


def sprint_report_context(spark, folder):
    """Everything a sprint report shows: figures, delivery, week, verdict and member cards."""
    _, fig = _figures(spark, folder)
    return CX.sprint_contexts(fig)


def manager_report_context(spark, folder):
    """Everything a manager's report shows: figures, delivered points, verdict and member cards."""
    _, fig = _figures(spark, folder)
    return CX.manager_contexts(fig)


def manager_sprint_report_context(spark, folder):
    """Report context per manager and sprint: figures, roster, verdict and leaderboard."""
    _, fig = _figures(spark, folder)
    return RE.manager_sprint_report_context(fig)


def members_text_table(spark, folder):
    """Aligned plain-text member table of each sprint report."""
    _, fig = _figures(spark, folder)
    return RE.members_text_table(RE.report_rows(fig, "sprint"))


def _all_report_rows(fig) -> DataFrame:
    rows = None
    for kind in RE.KINDS:
        part = RE.report_rows(fig, kind)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def insight_prompts(spark, folder):
    """Commentary prompt of every report of the three kinds."""
    _, fig = _figures(spark, folder)
    return RE.insight_prompts(_all_report_rows(fig), report_date=fig.as_of_text)


def dataset_prompts(spark, folder):
    """Per manager: nested sprint figures and assignee rollup as JSON, and the prompt."""
    s, p = _sp(spark, folder)
    return DG.dataset_prompts(s, p, S.active_sprints(s))


def render_report(spark, folder):
    """HTML page of every report, with commentary from the logged replies."""
    d, fig = _figures(spark, folder)
    rows = _all_report_rows(fig)
    return RE.render_report(rows, RP.insight_answers(d["replies"]))


def render_rule_report(spark, folder):
    """HTML page per sprint without a model: verdict, findings and advice."""
    _, fig = _figures(spark, folder)
    return RE.render_rule_report(fig)


def build_outbox(spark, folder):
    """Outbox rows of every report that has recipients."""
    d, fig = _figures(spark, folder)
    resolved = J.subjects_with_recipients(fig, d["rules"], d["contacts"], None, DEFAULT_ADDRESS).filter(
        F.col("has_members") & (F.size("recipients") > 0))
    pages = RE.render_report(_all_report_rows(fig), RP.insight_answers(d["replies"]))
    return RE.build_outbox(pages, resolved, RUN_DATE, SENDER)


# Jobs ---------------------------------------------------------------------

def _job_paths(spark, name):
    root = work_dir(spark, name)
    return f"{root}/outbox", f"{root}/answers"


def sprint_report_run(spark, folder):
    """Scheduled job: one routed message per active sprint, written to an outbox."""
    d = _inputs(spark, folder)
    outbox, answers = _job_paths(spark, "sprint_report_run")
    return J.sprint_report_run(d["snapshots"], d["plan"], d["rules"], outbox, answers, RUN_DATE, SENDER,
                               replies=d["replies"]).outbox


def manager_report_run(spark, folder):
    """Scheduled job: one message per manager, addressed from the contact list."""
    d = _inputs(spark, folder)
    outbox, answers = _job_paths(spark, "manager_report_run")
    return J.manager_report_run(d["snapshots"], d["plan"], d["contacts"], outbox, answers, RUN_DATE, SENDER,
                                DEFAULT_ADDRESS, replies=d["replies"]).outbox


def manager_sprint_report_run(spark, folder):
    """Scheduled job: one message per manager and active sprint with the leaderboard."""
    d = _inputs(spark, folder)
    outbox, answers = _job_paths(spark, "manager_sprint_report_run")
    return J.manager_sprint_report_run(d["snapshots"], d["plan"], d["contacts"], outbox, answers, RUN_DATE,
                                       SENDER, DEFAULT_ADDRESS, replies=d["replies"]).outbox


def snapshot_ingest(spark, folder):
    """Load the snapshot file into a snapshot table, quarantining rows that fail the schema."""
    root = work_dir(spark, "snapshot_ingest")
    return IN.snapshot_ingest(spark, f"{folder.rstrip('/')}/issue_snapshots.parquet", f"{root}/snapshots",
                              f"{root}/quarantine")


def plan_ingest(spark, folder):
    """Load the capacity sheet into a plan table, replacing the sprints it covers."""
    root = work_dir(spark, "plan_ingest")
    return IN.plan_ingest(spark, f"{folder.rstrip('/')}/capacity_plan.parquet", f"{root}/plan", f"{root}/quarantine")


def current_issue_upsert(spark, folder):
    """Merge the snapshot rows into a current-state table of every issue and sprint."""
    s, _ = _sp(spark, folder)
    return SL.current_issue_upsert(s, f"{work_dir(spark, 'current_issue_upsert')}/state")


def snapshot_stream_latest(spark, folder):
    """Stream the snapshot file into the current-state table."""
    root = work_dir(spark, "snapshot_stream_latest")
    return SL.snapshot_stream_latest(spark, folder, f"{root}/state", f"{root}/changes", f"{root}/checkpoint",
                                     path_glob="issue_snapshots.parquet")


def snapshot_stream_sprint_metrics(spark, folder):
    """Stream the snapshot file into a sprint-health sink table."""
    _, p = _sp(spark, folder)
    root = work_dir(spark, "snapshot_stream_sprint_metrics")
    return SM.snapshot_stream_sprint_metrics(spark, folder, p, f"{root}/work", f"{root}/checkpoint",
                                             path_glob="issue_snapshots.parquet")
