"""Declared schemas of the inputs and of the outbox.

Every column is nullable; the readers apply these schemas instead of
inferring one, so a batch with a drifting type fails loudly or is
quarantined by the ingest jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampType()
_LIST = T.ArrayType(T.StringType())

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("project", _S),
        T.StructField("issue_key", _S),
        T.StructField("summary", _S),
        T.StructField("description", _S),
        T.StructField("priority", _S),
        T.StructField("labels", _LIST),
        T.StructField("component_s", _LIST),
        T.StructField("fix_version_s", _LIST),
        T.StructField("resolution", _S),
        T.StructField("affects_version_s", _LIST),
        T.StructField("created", _TS),
        T.StructField("creator", _S),
        T.StructField("reporter", _S),
        T.StructField("issue_type", _S),
        T.StructField("status", _S),
        T.StructField("subtasks", _LIST),
        T.StructField("spill_over_sprints", _LIST),
        T.StructField("spill_over_count", T.LongType()),
        T.StructField("most_recent_comment", _S),
        T.StructField("assignee", _S),
        T.StructField("employee_id", _S),
        T.StructField("email", _S),
        T.StructField("story_points", _D),
        T.StructField("sprint_name", _S),
        T.StructField("sprint_start_date", _TS),
        T.StructField("sprint_end_date", _TS),
        T.StructField("backlog", _S),
        T.StructField("epic_link", _S),
        T.StructField("user_story_type", _S),
        T.StructField("compliance_impacts", _S),
        T.StructField("acceptance_criteria", _S),
        T.StructField("total_capacity_story_points", _D),
        T.StructField("manager", _S),
        T.StructField("associate_director", _S),
        T.StructField("director", _S),
        T.StructField("senior_director", _S),
        T.StructField("execution_timestamp", _TS),
    ]
)

SNAPSHOT_COLUMNS = tuple(f.name for f in SNAPSHOT_SCHEMA.fields)
LIST_COLUMNS = (
    "labels",
    "component_s",
    "fix_version_s",
    "affects_version_s",
    "subtasks",
    "spill_over_sprints",
)

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", _S),
        T.StructField("current_sprint", _S),
        T.StructField("manager", _S),
        T.StructField("total_capacity_story_points", _D),
        T.StructField("associate_director", _S),
        T.StructField("director", _S),
        T.StructField("senior_director", _S),
    ]
)
PLAN_COLUMNS = tuple(f.name for f in PLAN_SCHEMA.fields)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("pattern", _S),
        T.StructField("recipients", _LIST),
    ]
)

CONTACTS_SCHEMA = T.StructType(
    [T.StructField("manager", _S), T.StructField("manager_email", _S)]
)

REPLIES_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("report_kind", _S),
        T.StructField("report_key", _S),
        T.StructField("requested_at", _TS),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", _S),
    ]
)

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("report_kind", _S),
        T.StructField("report_key", _S),
        T.StructField("sender", _S),
        T.StructField("recipients", _LIST),
        T.StructField("subject", _S),
        T.StructField("html", _S),
    ]
)
OUTBOX_COLUMNS = tuple(f.name for f in OUTBOX_SCHEMA.fields)

ANSWERS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("report_kind", _S),
        T.StructField("prompt_hash", T.LongType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("answer", _S),
        T.StructField("commentary", _S),
        T.StructField("written_at", _TS),
    ]
)
