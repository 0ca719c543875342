"""Handouts: files per manager, their order, and runs for one manager (all names are made up)."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from sprintscope.plans.handouts import manager_handout_run
from sprintscope.plans.members import member_leaderboard
from sprintscope.sources.tables import read_inputs
from tests.conftest import data_dir
from tests.rows import plan, snapshots, ts

AS_OF = "2025-02-05 00:00:00"
MANAGERS = ("Ana", "ana", "Ana ", "", None, "Jos\u00e9", "Jose\u0301")


def tables(spark, managers=MANAGERS):
    issues, people = [], []
    for m, manager in enumerate(managers):
        for k, (points, status) in enumerate([(4.0, "Open"), (2.0, "Done"), (None, "Open"), (2.0, "Done")]):
            issues.append({
                "project": "PAY", "issue_key": f"PAY-{m}{k}", "sprint_name": "S1", "sprint_end_date": ts("2025-02-10 00:00:00"), "execution_timestamp": ts("2025-02-01 00:00:00"),
                "employee_id": f"U{m}{k}", "assignee": f"Person {9 - k}", "email": None if k == 1 else f"p{k}@example.com", "backlog": "N", "story_points": points, "status": status})
            people.append((f"U{m}{k}", "S1", manager, 5.0))
    return snapshots(spark, issues * 2), plan(spark, people)


def test_files_hold_one_manager_each_in_report_order(spark, tmp_path):
    path = str(tmp_path / "handouts")
    found = manager_handout_run(*tables(spark), path, AS_OF).collect()
    assert len(found) == 4 * len(MANAGERS)
    files = [pq.ParquetFile(f).read().to_pylist() for f in glob.glob(f"{path}/version=*/handout=*/*.parquet")]
    assert {f[0]["manager"] for f in files} == set(MANAGERS) and len(files) == len(MANAGERS)
    for rows in files:
        assert len({r["manager"] for r in rows}) == 1
        assert [(r["position"], r["assignee"]) for r in rows] == [(1, "Person 6"), (2, "Person 8"), (3, "Person 7"), (4, "Person 9")]


def test_one_manager_leaves_the_others_and_a_full_run_replaces_all(spark, tmp_path):
    path = str(tmp_path / "handouts")
    both = tables(spark, ("Ana", "Ben"))
    full = sorted(manager_handout_run(*both, path, AS_OF).collect())
    before = set(glob.glob(f"{path}/version=*/handout=*/*.parquet"))
    one = manager_handout_run(*both, path, AS_OF, manager="Ben").collect()
    assert sorted(one) == [r for r in full if r.manager == "Ben"]
    after = set(glob.glob(f"{path}/version=*/handout=*/*.parquet"))
    assert before < after and {pq.ParquetFile(f).read()["manager"][0].as_py() for f in after - before} == {"Ben"}
    assert {r.manager for r in manager_handout_run(*tables(spark, ("Ana",)), path, AS_OF).collect()} == {"Ana"}


def test_rows_are_those_of_the_leaderboard(spark, tmp_path):
    t = read_inputs(spark, data_dir("odd"))
    found = manager_handout_run(t["snapshots"], t["plan"], str(tmp_path / "handouts"), AS_OF)
    key = lambda row: tuple((v is None, v or 0) if not isinstance(v, str) else (False, v) for v in row)
    assert sorted(map(key, found.drop("position").collect())) == sorted(map(key, member_leaderboard(t["snapshots"], t["plan"], AS_OF).collect()))
