"""Incremental state, streams, ingest and report jobs.

Each test takes a fresh scratch folder; the batch results they are
compared with come from the batch queries over the same rows.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sprintscope.operators.latest import  latest_snapshot
from sprintscope.plans import jobs as J
from sprintscope.plans.teams import sprint_metrics
from sprintscope.sources import ingest as IN
from sprintscope.sources.tables import read_inputs
from tests.conftest import data_dir
from tests.oracle import norm


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(spark):
    return read_inputs(spark, data_dir("odd"))


def split_files(df, folder, parts=3):
    """Write the rows as several files in file order (a stand-in for extract files)."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64("issue_key", "execution_timestamp"), F.lit(parts)))
    for i in range(parts):
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_snapshot_ingest_quarantines_and_is_idempotent(spark, inputs):
    root = scratch()
    good = f"{data_dir('odd')}/issue_snapshots.parquet"
    bad = f"{root}/bad.json"
    with open(bad, "w") as fh:
        fh.write('{"issue_key": "X-1", "execution_timestamp": "2025-02-01T00:00:00Z", "story_points": "lots"}\n')
        fh.write('{"issue_key": null, "execution_timestamp": "2025-02-01T00:00:00Z"}\n')
        fh.write('{"issue_key": "X-2", "execution_timestamp": "2025-02-01T00:00:00Z", "story_points": "3"}\n')
    first = IN.snapshot_ingest(spark, good, f"{root}/table", f"{root}/quarantine")
    assert first.count() == inputs["snapshots"].count()
    assert IN.snapshot_ingest(spark, good, f"{root}/table", f"{root}/quarantine").count() == 0
    added = IN.snapshot_ingest(spark, bad, f"{root}/table", f"{root}/quarantine", fmt="json")
    assert [r.issue_key for r in added.collect()] == ["X-2"]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{root}/quarantine").collect())
    assert reasons == ["bad story_points", "missing issue_key"]
    table = IN.read_snapshot_table(spark, f"{root}/table")
    assert table.count() == inputs["snapshots"].count() + 1


def test_plan_ingest_replaces_covered_sprints(spark, inputs):
    root = scratch()
    p = inputs["plan"]
    valid = p.filter(F.col("employee_id").isNotNull() & F.col("current_sprint").isNotNull())
    # Each result is read at once: a later load replaces the files it lists.
    assert rows(IN.plan_ingest(spark, p, f"{root}/plan", f"{root}/quarantine")) == rows(valid)
    sprint = valid.select("current_sprint").first()[0]
    sheet = spark.createDataFrame([("U1", sprint, "Mgr", 5.0, None, None, None)], p.schema)
    after = IN.plan_ingest(spark, sheet, f"{root}/plan", f"{root}/quarantine")
    inside = rows(after.filter(F.col("current_sprint") == sprint))
    outside = rows(after.filter(F.col("current_sprint") != sprint))
    assert inside == rows(sheet)
    assert outside == rows(valid.filter(F.col("current_sprint") != sprint))
    assert rows(IN.plan_ingest(spark, sheet, f"{root}/plan", f"{root}/quarantine")) == sorted(inside + outside, key=repr)


def test_plan_ingest_keeps_odd_names_and_quarantine(spark, inputs):
    root, schema = scratch(), inputs["plan"].schema

    def load(*sheet):
        return IN.plan_ingest(spark, spark.createDataFrame([(*r, None, None, None) for r in sheet], schema), f"{root}/plan", f"{root}/bad")

    first = load(("U1", "", "M", 1.0), ("U2", "S1", "M", 2.0), (None, "S2", "M", 3.0))
    assert {r.current_sprint for r in first.collect()} == {"", "S1"}
    # All rows of S1 fail now; its old row goes nevertheless.
    assert [r.current_sprint for r in load((None, "S1", "M", 9.0)).collect()] == [""]
    assert load(("U3", "S3", "M", None)).count() == 2 and first.count() == 2
    assert sorted(r.reason for r in spark.read.parquet(f"{root}/bad").collect()) == ["missing employee_id"] * 2


def test_report_run_rerun_and_resume(spark):
    from sprintscope.schemas import OUTBOX_SCHEMA

    d = read_inputs(spark, data_dir("sf0.01"))
    root = scratch()
    args = dict(replies=d["replies"])
    full = J.sprint_report_run(d["snapshots"], d["plan"], d["rules"], f"{root}/a/outbox", f"{root}/a/answers",
                               "2025-02-05", "me@example.com", **args)
    # Read at once: the rerun below replaces the partition these rows come from.
    first = full.outbox.collect()
    expected = rows(spark.createDataFrame(first, OUTBOX_SCHEMA))
    assert len(expected) > 1
    skipped = {r.report_key for r in full.skipped.collect()}
    written = {r.report_key for r in first}
    assert not skipped & written
    counts = {r.outcome: r.report_count for r in full.summary.collect()}
    assert counts["found"] == counts["written"] + counts["no_recipients"] + counts["no_members"]
    assert counts["written"] == len(expected)
    rerun = J.sprint_report_run(d["snapshots"], d["plan"], d["rules"], f"{root}/a/outbox", f"{root}/a/answers",
                                "2025-02-05", "me@example.com", **args)
    assert rows(rerun.outbox) == expected
    # A stopped run left half of the rows, one of them with a changed body.
    keys = sorted(written)
    half = [r for r in first if r.report_key in keys[: len(keys) // 2]]
    half = [r if r.report_key != keys[0] else r.__class__(*[("<p>kept</p>" if f == "html" else r[f]) for f in r.__fields__])
            for r in half]
    spark.createDataFrame(half, OUTBOX_SCHEMA).write.partitionBy("run_date", "report_kind").parquet(f"{root}/b/outbox")
    resumed = J.sprint_report_run(d["snapshots"], d["plan"], d["rules"], f"{root}/b/outbox", f"{root}/b/answers",
                                  "2025-02-05", "me@example.com", resume=True, **args).outbox.collect()
    got = {r.report_key: r for r in resumed}
    assert set(got) == written
    assert got[keys[0]].html == "<p>kept</p>"
    assert rows(spark.createDataFrame([r for r in resumed if r.report_key != keys[0]], OUTBOX_SCHEMA)) == [
        x for x in expected if x[2] != keys[0]]
