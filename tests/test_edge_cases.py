"""Cases where files, rules, managers or replies are not as usual; all rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from pyspark.sql import functions as F

from sprintscope.catalog import manager_sprint_nested
from sprintscope.operators.replies import extract_replies
from sprintscope.operators.routing import route_by_pattern
from sprintscope.sources.ingest import read_snapshot_table, snapshot_ingest
from sprintscope.sources.outbox import read_outbox, write_outbox
from tests.conftest import data_dir


def test_a_column_missing_from_one_file_is_kept_for_the_others(spark, tmp_path):
    row = spark.sql("select 'A-1' issue_key, 'A' project, timestamp'2025-01-01 00:00:00' execution_timestamp, 3.0D story_points")
    row.write.parquet(f"{tmp_path}/full")
    row.drop("story_points").withColumn("issue_key", F.lit("A-2")).write.parquet(f"{tmp_path}/narrow")
    row.withColumn("issue_key", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/bad")
    paths = [f"{tmp_path}/{p}" for p in ("narrow", "full", "bad")]
    for _ in range(2):
        snapshot_ingest(spark, paths, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    found = {r.issue_key: r.story_points for r in read_snapshot_table(spark, f"{tmp_path}/table").collect()}
    assert found == {"A-1": 3.0, "A-2": None}
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_routing_in_slices_equals_routing_at_once(spark):
    sprints = spark.createDataFrame([("PAY_1",), ("CORE_2",), ("WEB_3",), ("xPAY",)], "sprint_name string")
    rules = spark.createDataFrame([(2, "PAY", ["b"]), (1, "P", ["a"]), (1, "CORE", None), (3, ".*_3", ["c"])], "rule_order int, pattern string, recipients array<string>")
    whole = sorted(route_by_pattern(sprints, rules).collect())
    assert whole == sorted(route_by_pattern(sprints, rules, max_broadcast_rows=1).collect())
    assert [r.rule_order for r in whole] == [1, 1, 3, None]


def test_only_a_body_that_is_json_as_a_whole_has_an_answer(spark):
    bodies = ['{"response": {"answer": "fine"}}', "503 Service Unavailable", '{"response": {"answer": "no"}} trailing', "", "{}"]
    rows = spark.createDataFrame([(k, 200, b) for k, b in enumerate(bodies)], "reply_id long, status_code int, body string")
    answers = [r.answer for r in extract_replies(rows).orderBy("reply_id").collect()]
    assert answers[0] == "fine" and answers[4] == "" and len(set(answers[1:4])) == 1 and answers[1].startswith("AI insights")


def test_members_of_a_null_manager_are_listed(spark):
    found = manager_sprint_nested(spark, data_dir("odd")).where("manager_name is null").collect()
    assert all(r.team_members_performance for r in found)


def test_a_run_without_messages_empties_its_partition(spark, tmp_path):
    path, day = f"{tmp_path}/outbox", dt.date(2025, 2, 5)
    none = read_outbox(spark, path, day, "sprint")
    row = spark.range(1).select(*[F.lit(day).alias(f.name) if f.name == "run_date" else F.lit("sprint").alias(f.name) if f.name == "report_kind" else F.lit(None).cast(f.dataType).alias(f.name) for f in none.schema])
    write_outbox(row, path, day, "sprint")
    write_outbox(row, path, day, "manager")
    assert read_outbox(spark, path, day, "sprint").count() == 1
    write_outbox(none, path, day, "sprint")
    assert read_outbox(spark, path, day, "sprint").count() == 0 and read_outbox(spark, path, day, "manager").count() == 1


def test_replies_that_are_more_than_one_value_get_the_fallback(spark):
    from sprintscope.config import FALLBACK_ANSWER
    from sprintscope.operators.replies import answer_text

    good = '{"response":{"answer":"a"}}'
    # Bodies made up to look like JSON at their start.
    bodies = [good, good + ',"x":1', good + "}", good + "]", good + "," + good, good + " trailing", "", None]
    rows = spark.createDataFrame([(k, 200, b) for k, b in enumerate(bodies)], "k int, s int, b string").orderBy("k")
    assert [r[0] for r in rows.select(answer_text("s", "b")).collect()] == ["a"] + [FALLBACK_ANSWER] * (len(bodies) - 1)
