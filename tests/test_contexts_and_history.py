"""Report contexts against the figures they gather, and a hand-worked issue history (made-up rows)."""

from __future__ import annotations

import pytest

from sprintscope import catalog
from sprintscope.plans.history import issue_history, time_in_status
from tests.conftest import data_dir
from tests.rows import snapshots, ts


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sprint_contexts_repeat_the_figures(spark, name):
    folder = data_dir(name)
    contexts = _by(catalog.sprint_report_context(spark, folder), "sprint_name")
    assert contexts
    sources = [_by(q(spark, folder), "sprint_name") for q in (catalog.sprint_metrics, catalog.delivery_summary, catalog.sprint_week)]
    verdicts = _by(catalog.capacity_verdicts(spark, folder), "sprint_name")
    for sprint, row in contexts.items():
        assert sum(m.total_issues_count for m in row["members"]) == row["total_issues_count"]
        assert row["capacity_insight"] == verdicts[sprint]["verdict"]
        for source in sources:
            for column in set(source[sprint]) & set(row):
                assert row[column] == pytest.approx(source[sprint][column]), column


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_manager_contexts_repeat_the_figures(spark, name):
    folder = data_dir(name)
    contexts = _by(catalog.manager_report_context(spark, folder), "manager")
    metrics = _by(catalog.manager_metrics(spark, folder), "manager")
    scorecards = catalog.member_sprint_metrics(spark, folder).collect()
    assert set(contexts) == set(metrics) & {r.manager for r in scorecards} - {None}
    for manager, row in contexts.items():
        assert len(row["members"]) == sum(r.manager == manager for r in scorecards)
        for column in set(metrics[manager]) & set(row):
            assert row[column] == pytest.approx(metrics[manager][column]), column


def test_history_of_one_issue(spark):
    def row(day, status, backlog="N"):
        return {"issue_key": "A-1", "sprint_name": "S", "project": "A", "status": status, "backlog": backlog,
                "execution_timestamp": ts(f"2025-01-0{day}T00:00:00")}

    rows = snapshots(spark, [row(5, "Done"), row(1, "Open"), row(2, "Open"), row(2, "Open"), row(3, "Hold"), row(4, "Open", "Y")])
    history = issue_history(rows).orderBy("version").collect()
    assert [(r.version, r.status, r.backlog, r.extracts_count) for r in history] == [
        (1, "Open", "N", 2), (2, "Hold", "N", 1), (3, "Open", "Y", 1), (4, "Done", "N", 1)]
    assert [r.valid_to for r in history] == [r.valid_from for r in history][1:] + [None]
    hours = {r.status: (r.total_hours, r.issues_now) for r in time_in_status(rows).collect()}
    assert hours == {"Open": (48.0, 0), "Hold": (24.0, 0), "Done": (0.0, 1)}
