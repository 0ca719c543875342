"""Dataset analysis of chosen sprints.

``dataset_prompts`` embeds each manager's nested sprint figures and
assignee rollup as JSON records, one prompt per manager.
``sprint_digest_run`` embeds the issue-level facts of each chosen sprint
(totals, status and priority counts, carried-over, blocked and labelled
issues, main component, assignee rollup) in one prompt per sprint and asks
the model.  Prompts are built per key, never one prompt for everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.operators.filters import join_null_safe
from sprintscope.operators.latest import issue_details
from sprintscope.operators.model import answers_for, prompt_hash, store_model_answers, stored_answers
from sprintscope.operators.sprints import in_sprints, sprint_list, sprint_name_frame
from sprintscope.plans import details as D
from sprintscope.plans.members import manager_sprint_nested
from sprintscope.session import materialize

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

ROLLUP_FIELDS = ("assignee", "issue_keys", "total_story_points", "total_capacity_story_points",
                 "spill_over_count", "total_issues")

DATASET_INSTRUCTIONS = (
    "Analyse the sprint data of one manager's teams below. The first JSON array holds one record per "
    "sprint with team figures and the members nested best completion rate first; the second holds one "
    "record per assignee with their issue keys, points, capacity and carried-over work. Describe delivery "
    "against capacity, completion, risks from overallocation and carried-over work, and give concrete "
    "recommendations."
)


def json_records(records_col) -> F.Column:
    return F.to_json(records_col, JSON_OPTIONS)


def _ordered_records(df: DataFrame, key: str, order_col: str, fields) -> DataFrame:
    entry = F.struct(F.struct(F.col(order_col).isNull().alias("n"), F.col(order_col).alias("v")).alias("k"),
                     F.struct(*[F.col(c) for c in fields]).alias("r"))
    return df.groupBy(key).agg(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["r"]).alias("records"))


def dataset_prompts(snapshots: DataFrame, plan: DataFrame, names) -> DataFrame:
    """Per manager: nested sprint figures and assignee rollup as JSON, and the prompt."""
    nested = manager_sprint_nested(snapshots, plan, names)
    metrics = _ordered_records(nested, "manager_name", "sprint_name", nested.columns).select(
        "manager_name", json_records(F.col("records")).alias("metrics_json"))
    rollup_rows = D.assignee_rollup(issue_details(snapshots, by_manager=True, columns=D.FACT_COLUMNS), keys=("manager", "assignee"))
    rollup = _ordered_records(rollup_rows, "manager", "assignee", ROLLUP_FIELDS).select(
        F.col("manager").alias("manager_name"), json_records(F.col("records")).alias("rollup_json"))
    out = join_null_safe(metrics, rollup, ["manager_name"]).withColumn(
        "rollup_json", F.coalesce(F.col("rollup_json"), F.lit("[]")))
    return out.withColumn(
        "prompt",
        F.concat(F.lit(DATASET_INSTRUCTIONS + "\n\nManager: "), F.coalesce(F.col("manager_name"), F.lit("")),
                 F.lit("\n\nSprint figures:\n"), F.col("metrics_json"),
                 F.lit("\n\nAssignee rollup:\n"), F.col("rollup_json")),
    ).select("manager_name", "metrics_json", "rollup_json", "prompt")


DIGEST_INSTRUCTIONS = (
    "Analyse the sprint below from its issue-level facts. Summarise progress, the status and priority "
    "mix, blocked and carried-over work, workload per assignee against capacity, recurring themes in "
    "labels and components, and recommend next steps."
)


def sprint_facts(snapshots: DataFrame, names) -> DataFrame:
    """Per chosen sprint: the issue-level facts as JSON texts."""
    chosen = sprint_name_frame(snapshots, names)
    issues = issue_details(in_sprints(snapshots, sprint_list(chosen)), flatten_lists=False, columns=D.FACT_COLUMNS)
    totals = D.sprint_totals(issues).select("sprint_name", json_records(F.struct(
        "total_story_points", "number_of_issues", "total_capacity", "capacity_utilization")).alias("totals"))

    def distribution(col):
        d = D.value_distribution(issues, col)
        return _ordered_records(d, "sprint_name", col, (col, "issue_count")).select(
            "sprint_name", json_records(F.col("records")).alias(f"{col}_counts"))

    spill = D.spillover_summary(issues).select("sprint_name", json_records(F.struct(
        "spilled_issues", "spilled_issue_keys", "spilled_points")).alias("spillover"))
    labels = D.label_summary(issues).select("sprint_name", json_records(F.col("labels")).alias("labels"))
    blocked = _ordered_records(D.blocked_issues(issues), "sprint_name", "issue_type",
                               ("issue_type", "blocked_count", "blocked_points", "issue_keys")).select(
        "sprint_name", json_records(F.col("records")).alias("blocked"))
    component = D.primary_component(issues).select("sprint_name", json_records(F.struct(
        "primary_component", "component_count")).alias("component"))
    rollup = _ordered_records(D.assignee_rollup(issues, keys=("sprint_name", "assignee")), "sprint_name",
                              "assignee", ROLLUP_FIELDS).select(
        "sprint_name", json_records(F.col("records")).alias("rollup"))
    out = totals
    for part in (distribution("status"), distribution("priority"), spill, labels, blocked, component, rollup):
        out = out.join(part, "sprint_name", "left")
    return out


def sprint_digest_prompts(snapshots: DataFrame, names) -> DataFrame:
    facts = sprint_facts(snapshots, names)

    def section(title, c):
        return F.concat(F.lit(f"\n\n{title}:\n"), F.coalesce(F.col(c), F.lit("[]")))

    prompt = F.concat(
        F.lit(DIGEST_INSTRUCTIONS + "\n\nSprint: "), F.col("sprint_name"),
        section("Totals", "totals"), section("Issues per status", "status_counts"),
        section("Issues per priority", "priority_counts"), section("Carried over", "spillover"),
        section("Labels", "labels"), section("Blocked issues", "blocked"),
        section("Primary component", "component"), section("Assignees", "rollup"),
    )
    return facts.select(F.lit("digest").alias("report_kind"), F.col("sprint_name").alias("report_key"),
                        prompt.alias("prompt"))


def sprint_digest_run(snapshots: DataFrame, names, answers_path: str, run_date, client=None,
                      partitions: int | None = None, concurrency: int = 8) -> DataFrame:
    """Model answer per chosen sprint from its embedded facts.

    Answers go to the store at ``answers_path`` and come from there, so neither
    reading the result again nor a second run of the day pays for them twice.
    Without a client, sprints without a stored answer get a placeholder.
    """
    prompts = materialize(sprint_digest_prompts(snapshots, names).withColumn("prompt_hash", prompt_hash()))
    if client is not None:
        store_model_answers(prompts, client, answers_path, run_date, "digest", partitions=partitions, concurrency=concurrency)
    store = stored_answers(snapshots.sparkSession, answers_path, run_date, "digest")
    answers = answers_for(prompts.select("report_kind", "report_key", "prompt_hash"), None, store)
    return prompts.drop("prompt_hash").join(answers, ["report_kind", "report_key"], "inner").select(
        F.col("report_key").alias("sprint_name"), "prompt", "status_code", "answer", "commentary", "answer_source")
