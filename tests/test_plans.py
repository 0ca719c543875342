"""Plan shape: the newest-row pick is limited before the shuffle, no query
forms a cartesian product, and Python runs only in the model stage."""

from __future__ import annotations

import re

import pytest

from sprintscope import catalog
from sprintscope.operators import latest
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_pick_is_limited_before_shuffle(spark):
    folder = data_dir("sf0.01")
    df = catalog.current_issues(spark, folder)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") >= 2


def test_no_cartesian_and_no_python(spark):
    folder = data_dir("sf0.01")
    for name in ("sprint_metrics", "manager_metrics", "manager_sprint_metrics", "member_sprint_metrics",
                 "member_leaderboard", "manager_sprint_nested", "issue_details", "route_by_pattern",
                 "insight_prompts", "render_report"):
        text = plan_text(getattr(catalog, name)(spark, folder))
        assert "CartesianProduct" not in text, name
        assert not any(node in text for node in PYTHON_NODES), name


def test_scan_prunes_columns(spark):
    folder = data_dir("sf0.01")
    text = plan_text(catalog.sprint_metrics(spark, folder))
    assert "description" not in text and "summary" not in text


@pytest.fixture
def no_broadcasts(spark):
    """Joins as for tables too large to broadcast, unless a size was checked."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


@pytest.mark.parametrize("short_list", [True, False])
def test_the_history_is_never_dealt_by_sprint(spark, no_broadcasts, monkeypatch, short_list):
    folder = data_dir("odd")
    expected = sorted(catalog.current_issues(spark, folder).collect())
    if not short_list:
        monkeypatch.setattr(latest, "small_table", lambda df: None)
    df = catalog.current_issues(spark, folder)
    text = plan_text(df)
    dealt = re.findall(r"hashpartitioning\(([^)]*), \d+\)", text)
    assert dealt and sorted(df.collect()) == expected
    # Of the snapshots, only what is left after the first pick may be dealt by sprint.
    first_pick = text[text.rindex("Window [row_number"):]
    assert not re.search(r"hashpartitioning\(sprint_name#\d+, \d+\)", first_pick[: first_pick.index("FileScan")])


def test_long_texts_stay_where_they_are_read(spark):
    folder = data_dir("sf0.01")
    for name in ("sprint_totals", "status_distribution", "label_summary"):
        text = plan_text(getattr(catalog, name)(spark, folder))
        # Only rows that share their key and time with a different row meet in full.
        assert text.count("FileScan") <= 2 and "LeftSemi" in text, name


def test_team_figures_need_no_expand_and_findings_no_sprint_window(spark):
    folder = data_dir("sf0.01")
    assert "Expand" not in plan_text(catalog.manager_metrics(spark, folder))
    assert not re.search(r"Window \[[^\]]*\], \[sprint_name#\d+\]", plan_text(catalog.key_observations(spark, folder)))


def test_nested_figures_read_the_snapshots_once(spark):
    df = catalog.manager_sprint_nested(spark, data_dir("sf0.01"))
    df.collect()
    text = plan_text(df)
    final = text[: text.index("Initial Plan")] if "Initial Plan" in text else text
    assert len(re.findall(r"FileScan parquet \[[^\]]*issue_key", final)) == 1
