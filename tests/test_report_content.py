"""What prompts, pages and messages say, for one sprint worked by hand.

People, addresses, issues and the model's answers are made up.
"""

from __future__ import annotations

import json
import re
import tempfile

import pytest

from sprintscope.plans import jobs
from sprintscope.plans.reports import Figures, build_outbox, insight_prompts, members_text_table, render_report, render_rule_report, report_rows
from tests.rows import plan, snapshots, ts

LABELS = {
    "Sprint week": "2", "Team capacity (points)": "15", "Assigned points": "17", "Completed points": "11",
    "Completed points per committed point (%)": "64.71", "Points added after day 5": "6", "Team members": "2", "Issues": "3",
    "Completed issues": "2", "High priority issues": "1", "Medium priority issues": "1", "Low priority issues": "1",
    "Stories": "2", "Tasks": "0", "Bugs": "1", "Other issue types": "0", "Capacity utilisation (%)": "113.33",
    "Completion rate (done issues per assigned point, %)": "11.76", "Allocation status": "OVERALLOCATED", "Unused capacity (points)": "0",
}


def issue(key, person, points, status, priority, kind, created):
    name, number = person
    return dict(issue_key=key, sprint_name="T_S1", sprint_start_date=ts("2025-01-27"), sprint_end_date=ts("2025-02-14"), backlog="N",
                execution_timestamp=ts("2025-02-04"), assignee=name, employee_id=number, email=f"{number}@example.com", manager="Mia <Moss>",
                story_points=points, status=status, priority=priority, issue_type=kind, created=ts(created))


@pytest.fixture(scope="module")
def tables(spark):
    ann, bo = ("Ann O'Dee", "U1"), ("Bo", "U2")
    rows = [issue("T-1", ann, 8.0, "Done", "High", "Story", "2025-01-20"), issue("T-2", ann, 6.0, "Open", "Medium", "Story", "2025-02-03"),
            issue("T-3", bo, 3.0, "Done", "Low", "Bug", "2025-01-20")]
    return snapshots(spark, rows), plan(spark, [("U1", "T_S1", "Mia <Moss>", 10.0), ("U2", "T_S1", "Mia <Moss>", 5.0)])


@pytest.fixture(scope="module")
def figures(tables):
    return Figures.build(*tables)


@pytest.mark.parametrize("kind", ["sprint", "manager", "manager_sprint"])
def test_prompt_states_every_figure(figures, kind):
    reports = report_rows(figures, kind)
    (row,) = insight_prompts(reports, report_date=figures.as_of_text).collect()
    said = dict(re.findall("^(.+?): (.*)$", row.prompt, re.M))
    expected = dict(LABELS) | {"Scope creep (issues added after day 5)": "1" if kind == "sprint" else "0", "Report date": "2025-02-05 00:00:00 UTC"}
    if kind == "manager":
        expected |= {"Sprint name": "", "Sprint start date": "", "Sprint week": ""}
    else:
        expected |= {"Sprint name": "T_S1"}
        assert "2025" in said["Sprint start date"]
    if kind == "manager_sprint":
        expected["Completion rate (done issues per assigned point, %)"] = "11.76"
    assert {k: said[k] for k in expected} == expected
    assert members_text_table(reports).first().text in row.prompt
    for section in ("Key Performance Insights", "Areas of Strength & Concern", "Actionable Recommendations", "Team Optimization Suggestions", "</html_output>"):
        assert section in row.prompt


def test_page_shows_figures_members_and_safe_commentary(spark, figures):
    answers = spark.createDataFrame([("sprint", "T_S1", "<p>Well done</p><script>x()</script>")], "report_kind string, report_key string, commentary string")
    page = render_report(report_rows(figures, "sprint"), answers).first().html
    figures_shown = re.findall('<div class="fig[^"]*">(.*?)</div><div>(.*?)</div>', page)
    assert sorted(value for value, _ in figures_shown) == ["11.76%", "113.33%", "15", "17"]
    assert "<p>Well done</p>" in page and "<script" not in page and "&lt;script&gt;" in page
    cards = re.findall('<div class="card"><b>(.*?)</b>.*?Capacity: (.*?) &middot; Assigned: (.*?) &middot; Issues: (.*?) &middot; Completed: (.*?) &middot; Rate: (.*?)</div>', page)
    assert cards == [("Ann O&#39;Dee", "10", "14", "2", "1", "7.14"), ("Bo", "5", "3", "1", "1", "33.33")]
    assert "<td>High" in page and page.startswith("<!DOCTYPE html>") and page.endswith("</html>")


def test_rule_report_greets_judges_and_advises(figures):
    (row,) = render_rule_report(figures).collect()
    notes = re.search("<h3>Key observations</h3><ul><li>(.*?)</li></ul>", row.html)[1].split("</li><li>")
    assert notes == ["Ann O&#39;Dee is at 140% of their capacity.", "The team is allocated above its capacity."]
    assert "Hello Mia," in row.html and "by 2 points" in row.html and "utilisation 113.3%" in row.html and "<h3>Advice</h3>" in row.html


def test_messages_name_their_subject(spark, figures):
    pages = spark.createDataFrame([("sprint", "T_S1", "<p>1</p>"), ("manager", "Mia", "<p>2</p>"), ("manager_sprint", "Mia | T_S1", "<p>3</p>"), ("manager", "Left out", "")],
                                  "report_kind string, report_key string, html string")
    people = spark.createDataFrame([("sprint", "T_S1", None, "T_S1", ["a@example.com"]), ("manager", "Mia", "Mia", None, ["b@example.com"]),
                                    ("manager_sprint", "Mia | T_S1", "Mia", "T_S1", ["c@example.com", "d@example.com"])],
                                   "report_kind string, report_key string, manager string, sprint_name string, recipients array<string>")
    rows = {r.report_kind: r for r in build_outbox(pages, people, "2025-02-05", "me@example.com").collect()}
    assert {k: (r.html, len(r.recipients), r.sender) for k, r in rows.items()} == {
        "sprint": ("<p>1</p>", 1, "me@example.com"), "manager": ("<p>2</p>", 1, "me@example.com"), "manager_sprint": ("<p>3</p>", 2, "me@example.com")}
    assert rows["sprint"].subject.endswith("T_S1") and rows["manager"].subject.endswith("Mia") and rows["manager_sprint"].subject.endswith("T_S1 - Mia")
    assert len({r.subject for r in rows.values()}) == 3


@pytest.mark.parametrize("kind", ["manager", "manager_sprint"])
def test_manager_runs_write_one_answered_message(spark, tables, kind):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = f"{root}/calls.txt"

    def model(prompt):
        with open(log, "a") as file:
            file.write("call\n")
        return 201, json.dumps({"response": {"answer": f"<html_output><p>Advice {len(prompt) > 500}</p></html_output>"}})

    contacts = spark.createDataFrame([("Mia <Moss>", "Mia@Example.com"), ("Other", "other@example.com")], "manager string, manager_email string")
    run = jobs.manager_report_run if kind == "manager" else jobs.manager_sprint_report_run
    for _ in range(2):
        result = run(*tables, contacts, f"{root}/outbox", f"{root}/answers", "2025-02-05", "me@example.com", "leads@example.com", client=model, concurrency=2)
        (row,) = result.outbox.collect()
        assert row.report_key == ("Mia <Moss>" if kind == "manager" else "Mia <Moss> | T_S1") and [a.lower() for a in row.recipients] == ["mia@example.com"]
        assert "<p>Advice True</p>" in row.html and "Ann O&#39;Dee" in row.html and "Mia &lt;Moss&gt;" in row.html
        assert {r.outcome: r.report_count for r in result.summary.collect()} == {"found": 1, "written": 1, "no_members": 0, "no_recipients": 0}
    assert open(log).read() == "call\n"
