"""Reply extraction, last-reply choice, pattern routing and recipient resolution."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import functions as F

from sprintscope.config import FALLBACK_ANSWER
from sprintscope.operators.replies import extract_replies, insight_answers
from sprintscope.operators.routing import flatten_addresses, resolve_recipients, route_by_pattern
from sprintscope.schemas import CONTACTS_SCHEMA, REPLIES_SCHEMA, RULES_SCHEMA


def body(answer):
    return json.dumps({"response": {"answer": answer}})


# Made-up model replies covering success, failure and malformed bodies.
REPLIES = [
    (1, 200, body("Intro\n<html_output>\n  <p>Hi</p>\n</html_output>\nBye"), "<p>Hi</p>"),
    (2, 201, body("plain text"), "plain text"),
    (3, 500, body("<html_output>x</html_output>"), None),
    (4, 200, json.dumps({"response": {}}), ""),
    (5, 200, "not json at all", None),
    (6, 200, body("<html_output></html_output>"), ""),
    (7, 200, body("<html_output>a</html_output><html_output>b</html_output>"), "a"),
    (8, 200, body("<HTML_OUTPUT>up</HTML_OUTPUT>"), "<HTML_OUTPUT>up</HTML_OUTPUT>"),
    (9, 200, body("<html_output>\tno close"), "<html_output>\tno close"),
    (10, 429, "", None),
]


def test_extract_tagged(spark):
    t0 = _dt.datetime(2025, 2, 5)
    rows = [(i, "sprint", f"S{i}", t0, code, b) for i, code, b, _ in REPLIES]
    got = {r.reply_id: r for r in extract_replies(spark.createDataFrame(rows, REPLIES_SCHEMA)).collect()}
    for i, _, _, expected in REPLIES:
        if expected is None:
            assert got[i].answer == FALLBACK_ANSWER and got[i].commentary == FALLBACK_ANSWER
        else:
            assert got[i].commentary == expected, i


def test_last_reply_wins(spark):
    t0 = _dt.datetime(2025, 2, 5)
    rows = [
        (1, "sprint", "S1", t0, 429, ""),
        (2, "sprint", "S1", t0 + _dt.timedelta(minutes=1), 200, body("later")),
        (3, "sprint", "S2", t0, 200, body("first")),
        (4, "sprint", "S2", t0, 200, body("same time, larger id")),
        (5, "sprint", "S2 ", t0, 200, body("padded key is another report")),
    ]
    got = {(r.report_key, r.reply_id, r.answer) for r in insight_answers(spark.createDataFrame(rows, REPLIES_SCHEMA)).collect()}
    assert got == {("S1", 2, "later"), ("S2", 4, "same time, larger id"), ("S2 ", 5, "padded key is another report")}


def test_route_by_pattern(spark):
    rules = spark.createDataFrame([
        (20, "SQ[2-7]_", ["b@example.com"]),
        (10, r"SQ[0-3]_2025_S\d+$", ["a@example.com"]),
        (30, "(?i)ops", None),
        (40, "MID", ["m@example.com"]),
        (30, "(?i)opsx", ["late@example.com"]),
    ], RULES_SCHEMA)
    sprints = spark.createDataFrame([("SQ2_2025_S01",), ("SQ5_2025_S01",), ("SQ9_2025_S01",), ("OPS_1",),
                                     ("X_MID",)], "sprint_name string")
    got = {r.sprint_name: (r.rule_order, r.recipients) for r in route_by_pattern(sprints, rules).collect()}
    assert got == {
        "SQ2_2025_S01": (10, ["a@example.com"]),
        "SQ5_2025_S01": (20, ["b@example.com"]),
        "SQ9_2025_S01": (None, []),
        "OPS_1": (30, []),
        "X_MID": (None, []),
    }


def test_resolve_recipients(spark):
    subjects = spark.createDataFrame([
        ("sprint", "S1", True, None, "S1"),
        ("sprint", "S2", True, None, "S2"),
        ("manager", "Mgr A", True, "Mgr A", None),
        ("manager", "Mgr B", True, "Mgr B", None),
    ], "report_kind string, report_key string, has_members boolean, manager string, sprint_name string")
    routes = spark.createDataFrame([("S1", 1, ["x@example.com", None]), ("S2", None, [])],
                                   "sprint_name string, rule_order int, recipients array<string>")
    contacts = spark.createDataFrame([("Mgr A", "z@example.com"), ("Mgr A", "y@example.com"), ("Mgr A", None),
                                      ("Mgr A", "y@example.com")], CONTACTS_SCHEMA)
    got = {r.report_key: r.recipients for r in
           resolve_recipients(subjects, routes, contacts, None, "d@example.com").collect()}
    assert got == {"S1": ["x@example.com"], "Mgr A": ["y@example.com", "z@example.com"], "Mgr B": ["d@example.com"]}
    forced = resolve_recipients(subjects, routes, contacts, [["o@example.com"], None, "p@example.com"], "d@example.com")
    assert {r.report_key: r.recipients for r in forced.collect()} == {
        k: ["o@example.com", "p@example.com"] for k in ("S1", "S2", "Mgr A", "Mgr B")}
    assert flatten_addresses([["a", ["b", None]], None, "c"]) == ["a", "b", "c"]
    assert resolve_recipients(subjects, routes, contacts, [], None).filter(F.col("report_key") == "S2").count() == 0
