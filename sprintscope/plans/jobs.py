"""Scheduled report jobs: one message per sprint, per manager, or per manager
and sprint, stored in the outbox.

Order of work, chosen so that paid model calls happen at most once per
report and a restart repeats nothing already done:

1. compute the figures once and list every subject with its recipients;
   subjects without member rows or recipients are skipped and counted;
2. build prompts only for the reports that will be written;
3. logged replies and answers already in the answer store are reused; the
   client is called for the remaining prompts only, and the stage that
   calls it appends the answers to the store before anything renders;
4. render from the stored answers and write the outbox partition
   (run_date, report_kind) as a new version, which replaces the one before
   it only once it is complete.

With ``resume=True`` complete rows already in the outbox partition are
kept as they are and only missing reports are rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.config import DEFAULT_VOCABULARY, Vocabulary
from sprintscope.operators.model import answers_for, prompt_hash, store_model_answers, stored_answers
from sprintscope.operators.replies import insight_answers
from sprintscope.operators.routing import resolve_recipients, route_by_pattern
from sprintscope.plans.reports import (
    Figures,
    build_outbox,
    insight_prompts,
    render_report,
    report_rows,
    report_subjects,
    run_summary,
)
from sprintscope.schemas import OUTBOX_COLUMNS
from sprintscope.session import checkpoint_root, materialize
from sprintscope.sources.outbox import as_date, read_outbox, write_outbox


@dataclass
class ReportRun:
    """Result of a run: ``outbox`` reads the version this run has written, ``summary`` counts outcomes and ``skipped``
    lists the subjects left out, with the reason in its columns."""

    outbox: DataFrame
    summary: DataFrame
    skipped: DataFrame


def subjects_with_recipients(fig: Figures, rules: DataFrame | None, contacts: DataFrame | None,
                             override=None, default_address: str | None = None) -> DataFrame:
    """Every subject with ``has_members`` and its recipient list (possibly empty)."""
    spark = fig.sprints.sparkSession
    subjects = report_subjects(fig)
    routes = (
        route_by_pattern(fig.sprints, rules) if rules is not None
        else spark.createDataFrame([], "sprint_name string, rule_order int, recipients array<string>")
    )
    if contacts is None:
        contacts = spark.createDataFrame([], "manager string, manager_email string")
    return resolve_recipients(subjects, routes, contacts, override, default_address, drop_empty=False)


def run_reports(
    kind: str,
    fig: Figures,
    outbox_path: str,
    answers_path: str,
    run_date,
    sender: str,
    rules: DataFrame | None = None,
    contacts: DataFrame | None = None,
    replies: DataFrame | None = None,
    client=None,
    override=None,
    default_address: str | None = None,
    resume: bool = False,
    model_partitions: int | None = None,
    concurrency: int = 8,
    v: Vocabulary = DEFAULT_VOCABULARY,
) -> ReportRun:
    """Write the messages of one report kind; ``concurrency`` model calls run at once in each of ``model_partitions`` tasks."""
    spark = fig.sprints.sparkSession
    checkpoint_root(spark)
    day = as_date(run_date)
    fig.persist()
    resolved = materialize(subjects_with_recipients(fig, rules, contacts, override, default_address).filter(
        F.col("report_kind") == kind
    ))
    summary = run_summary(resolved).filter(F.col("report_kind") == kind)
    skipped = resolved.filter(~F.col("has_members") | (F.size("recipients") == 0)).select(
        "report_kind", "report_key", "has_members", "recipients"
    )
    todo = resolved.filter(F.col("has_members") & (F.size("recipients") > 0)).select(
        "report_kind", "report_key", "manager", "sprint_name", "recipients"
    )

    kept = None
    todo_render = todo
    if resume:
        existing = read_outbox(spark, outbox_path, day, kind).filter(F.col("html").isNotNull())
        kept = existing.groupBy("report_key").agg(F.min("html").alias("html")).join(
            todo.select("report_key"), "report_key", "left_semi"
        )
        todo_render = todo.join(kept.select("report_key"), "report_key", "left_anti")

    reports = materialize(report_rows(fig, kind, v).join(todo_render.select("report_kind", "report_key"),
                                                         ["report_kind", "report_key"], "left_semi"))
    fig.unpersist()
    prompts = insight_prompts(reports, report_date=fig.as_of_text).withColumn("prompt_hash", prompt_hash())
    logged = None
    if replies is not None:
        logged = insight_answers(replies).filter(F.col("report_kind") == kind)
    if client is not None:
        need = prompts if logged is None else prompts.join(
            logged.select("report_kind", "report_key"), ["report_kind", "report_key"], "left_anti")
        store_model_answers(need, client, answers_path, day, kind, partitions=model_partitions,
                            concurrency=concurrency)
    store = stored_answers(spark, answers_path, day, kind)
    answers = answers_for(prompts.select("report_kind", "report_key", "prompt_hash"), logged, store)

    pages = render_report(reports, answers)
    final = build_outbox(pages, todo_render, day, sender).select(*OUTBOX_COLUMNS)
    if kept is not None:
        again = todo.join(kept, "report_key", "inner")
        old = build_outbox(again.select("report_kind", "report_key", "html"), todo, day, sender)
        final = final.unionByName(old.select(*OUTBOX_COLUMNS))
    write_outbox(final, outbox_path, day, kind)
    return ReportRun(outbox=read_outbox(spark, outbox_path, day, kind), summary=summary, skipped=skipped)


def sprint_report_run(snapshots, plan, rules, outbox_path, answers_path, run_date, sender,
                      replies=None, client=None, override=None, as_of=None, resume=False, **model) -> ReportRun:
    """One routed message per active sprint with members and recipients.

    ``model`` may set ``model_partitions`` and ``concurrency`` (see ``run_reports``).
    """
    fig = Figures.build(snapshots, plan, as_of)
    return run_reports("sprint", fig, outbox_path, answers_path, run_date, sender, rules=rules,
                       replies=replies, client=client, override=override, resume=resume, **model)


def manager_report_run(snapshots, plan, contacts, outbox_path, answers_path, run_date, sender,
                       default_address, replies=None, client=None, override=None, as_of=None,
                       resume=False, **model) -> ReportRun:
    """One message per manager across all active sprints, addressed from the contact list."""
    fig = Figures.build(snapshots, plan, as_of)
    return run_reports("manager", fig, outbox_path, answers_path, run_date, sender, contacts=contacts,
                       replies=replies, client=client, override=override, default_address=default_address,
                       resume=resume, **model)


def manager_sprint_report_run(snapshots, plan, contacts, outbox_path, answers_path, run_date, sender,
                              default_address, replies=None, client=None, override=None, as_of=None,
                              resume=False, **model) -> ReportRun:
    """One message per manager and active sprint with the manager's leaderboard."""
    fig = Figures.build(snapshots, plan, as_of)
    return run_reports("manager_sprint", fig, outbox_path, answers_path, run_date, sender, contacts=contacts,
                       replies=replies, client=client, override=override, default_address=default_address,
                       resume=resume, **model)
