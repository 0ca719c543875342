"""The model stage with a deterministic stand-in client, the member table and
HTML escaping."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from sprintscope.config import DISABLED_ANSWER, FALLBACK_ANSWER
from sprintscope.functions.text import html_escape, number_text, safe_markup
from sprintscope.operators.model import generate_insights, store_model_answers, stored_answers
from sprintscope.plans.reports import member_grid, members_text


class CountingClient:
    """Made-up model: answers by prompt text and logs each call to a file."""

    def __init__(self, log_path):
        self.log_path = log_path

    def __call__(self, prompt):
        with open(self.log_path, "a") as fh:
            fh.write(prompt + "\n")
        if prompt == "fail":
            raise RuntimeError("connection reset")
        if prompt == "busy":
            return 503, ""
        if prompt == "untagged":
            return 200, json.dumps({"response": {"answer": "just text"}})
        if prompt == "empty":
            return 201, json.dumps({"response": {"answer": ""}})
        return 200, json.dumps({"response": {"answer": f"<html_output> <b>{prompt}</b> </html_output>"}})


def _prompts(spark, rows):
    return spark.createDataFrame(rows, "report_kind string, report_key string, prompt string")


def test_generate_insights(spark):
    log = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "calls.txt")
    prompts = _prompts(spark, [("sprint", "A", "hello"), ("sprint", "B", "hello"), ("sprint", "C", "fail"),
                               ("sprint", "D", "busy"), ("sprint", "E", "untagged"), ("sprint", "F", "empty"),
                               ("sprint", "G", "stored one")])
    stored = spark.createDataFrame([("sprint", "G", 200, "kept", "kept")],
                                   "report_kind string, report_key string, status_code int, answer string, commentary string")
    got = {r.report_key: r for r in generate_insights(prompts, CountingClient(log), stored=stored).collect()}
    assert got["A"].commentary == "<b>hello</b>" and got["B"].commentary == "<b>hello</b>"
    assert got["C"].answer == FALLBACK_ANSWER and got["D"].answer == FALLBACK_ANSWER
    assert got["E"].commentary == "just text" and got["F"].commentary == ""
    assert got["G"].answer_source == "stored" and got["G"].commentary == "kept"
    calls = open(log).read().splitlines()
    # One call per distinct prompt; the stored report makes none.
    assert sorted(calls) == sorted(["hello", "fail", "busy", "untagged", "empty"])
    off = {r.report_key: r.answer for r in generate_insights(prompts, None).collect()}
    assert set(off.values()) == {DISABLED_ANSWER}


def test_store_skips_answered_prompts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log, store = os.path.join(root, "calls.txt"), os.path.join(root, "store")
    prompts = _prompts(spark, [("sprint", "A", "one"), ("sprint", "B", "two")]).withColumn(
        "prompt_hash", F.xxhash64("prompt"))
    store_model_answers(prompts.filter("report_key = 'A'"), CountingClient(log), store, "2025-02-05", "sprint")
    store_model_answers(prompts, CountingClient(log), store, "2025-02-05", "sprint")
    assert sorted(open(log).read().splitlines()) == ["one", "two"]
    assert stored_answers(spark, store, "2025-02-05", "sprint").count() == 2


def test_a_good_answer_is_kept_and_paid_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log, store = os.path.join(root, "calls.txt"), os.path.join(root, "store")
    prompts = _prompts(spark, [("sprint", "A", "empty"), ("sprint", "B", "busy")]).withColumn("prompt_hash", F.xxhash64("prompt"))
    for _ in range(2):
        store_model_answers(prompts, CountingClient(log), store, "2025-02-05", "sprint")
    # The client answers "empty" with status 201; only the failed call is repeated.
    assert sorted(open(log).read().splitlines()) == ["busy", "busy", "empty"]
    # A later failure, as an older version of a job might have stored it, doesn't take the answer's place.
    later = spark.read.parquet(store).where("status_code = 201").withColumn("status_code", F.lit(503)).withColumn(
        "answer", F.lit(FALLBACK_ANSWER)).withColumn("written_at", F.current_timestamp())
    later.write.mode("append").partitionBy("run_date", "report_kind").parquet(store)
    kept = {r.status_code: r.answer for r in stored_answers(spark, store, "2025-02-05", "sprint").collect()}
    assert kept == {201: "", 503: FALLBACK_ANSWER}


def test_digest_answers_are_stored(spark):
    from sprintscope.operators.sprints import active_sprints
    from sprintscope.plans.digest import sprint_digest_run
    from sprintscope.sources.tables import read_inputs
    from tests.conftest import data_dir

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log, snapshots = os.path.join(root, "calls.txt"), read_inputs(spark, data_dir("sf0.001"))["snapshots"]
    chosen = active_sprints(snapshots)
    first = sprint_digest_run(snapshots, chosen, f"{root}/answers", "2025-02-05", CountingClient(log))
    answers = {r.sprint_name: r.answer for r in first.collect()}
    assert set(answers) == {r.sprint_name for r in chosen.collect()} and first.count() == len(answers)
    again = sprint_digest_run(snapshots, chosen, f"{root}/answers", "2025-02-05", CountingClient(log))
    assert {r.sprint_name: r.answer for r in again.collect()} == answers
    prompts = [r.prompt for r in first.collect()]
    assert open(log).read() == "".join(sorted((p + "\n" for p in prompts), key=open(log).read().index))
    assert all(name in prompt and "Issues per status" in prompt for name, prompt in ((r.sprint_name, r.prompt) for r in first.collect()))


def test_number_text_and_escaping(spark):
    df = spark.createDataFrame([(10.0, "<script>alert('x')</script> & co", "<p>ok</p><script>bad()</script>"),
                                (12.5, None, "<b onclick='x'>hi</b>"), (1e7, "a", None), (None, "b", "c")],
                               "x double, name string, answer string")
    got = df.select(number_text("x").alias("n"), html_escape("name").alias("e"), safe_markup("answer").alias("s")).collect()
    assert [r.n for r in got] == ["10", "12.5", "10000000", ""]
    assert got[0].e == "&lt;script&gt;alert(&#39;x&#39;)&lt;/script&gt; &amp; co"
    assert got[0].s == "<p>ok</p>&lt;script&gt;bad()&lt;/script&gt;"
    assert "<b" not in got[1].s and "onclick" in got[1].s
    assert got[1].e == ""


def _python_table(members):
    header = ["name", "capacity", "assigned", "issues", "completed", "rate"]

    def num(v):
        if v is None:
            return ""
        return str(int(v)) if float(v).is_integer() else repr(float(v))

    rows = [[m[0] or "", num(m[1]), num(m[2]), num(m[3]), num(m[4]), num(m[5])] for m in members]
    widths = [max(len(r[i]) for r in [header] + rows) for i in range(6)]
    return "\n".join("  ".join(c.rjust(w) for c, w in zip(r, widths)).rstrip(" ") for r in [header] + rows)


def test_members_text_table_alignment(spark):
    members = [("Ann Ø", 10.0, 12.5, 3, 2.0, 16.0), (None, None, 3.0, 1, 0.0, 0.0), ("Bo", 8.0, None, 12, 1.0, 0.0)]
    schema = ("members array<struct<name:string,email:string,sprint_name:string,capacity:double,"
              "assigned_points:double,total_issues:bigint,completed:double,completion_rate:double>>")
    df = spark.createDataFrame([([(m[0], None, None, m[1], m[2], m[3], m[4], m[5]) for m in members],)], schema)
    text = df.select(members_text("members").alias("t")).first().t
    assert text == _python_table(members)
    assert len(text.split("\n")) == len(members) + 1
    grid = df.select(member_grid("members").alias("g")).first().g
    assert grid.count("<tr>") == 2 and grid.count('class="card"') == 3


def test_dataset_prompts_embed_parsed_records(spark):
    from sprintscope import catalog
    from sprintscope.plans.details import assignee_rollup
    from sprintscope.operators.latest import issue_details
    from sprintscope.operators.sprints import active_sprints
    from sprintscope.plans.members import manager_sprint_nested
    from sprintscope.sources.tables import read_inputs
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    t = read_inputs(spark, folder)
    prompts = {r.manager_name: r for r in catalog.dataset_prompts(spark, folder).collect()}
    nested = manager_sprint_nested(t["snapshots"], t["plan"], active_sprints(t["snapshots"])).collect()
    assert set(prompts) == {r.manager_name for r in nested}
    for manager, row in prompts.items():
        records = json.loads(row.metrics_json)
        mine = sorted((r for r in nested if r.manager_name == manager), key=lambda r: r.sprint_name)
        assert [r["sprint_name"] for r in records] == [r.sprint_name for r in mine]
        assert [r["assigned_points"] for r in records] == [r.assigned_points for r in mine]
        assert records[0]["sprint_start_date"].endswith("Z") and "T" in records[0]["sprint_start_date"]
        assert len(records[0]["team_members_performance"]) == len(mine[0].team_members_performance)
        assert row.metrics_json in row.prompt and row.rollup_json in row.prompt
        rollup = json.loads(row.rollup_json)
        expected = assignee_rollup(issue_details(t["snapshots"], manager=manager)).collect()
        assert sorted(r["assignee"] for r in rollup) == sorted(r.assignee for r in expected)
        assert [r["assignee"] for r in rollup] == sorted(r["assignee"] for r in rollup)


def test_a_hung_call_fails_alone_and_calls_overlap():
    import time

    from sprintscope.operators.model import call_all

    def client(prompt):
        time.sleep(5 if prompt == "hangs" else 0.2)
        return 200, prompt

    assert call_all(client, ["hangs", "a", "b", "c"], 1.0, 1) == [(-1, None), (200, "a"), (200, "b"), (200, "c")]
    began = time.monotonic()
    assert len(call_all(client, ["a"] * 8, 5.0, 8)) == 8
    assert time.monotonic() - began < 1.0
