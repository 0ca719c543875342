"""Vocabulary and thresholds shared by every query.

The values are the ones the tracker and the reporting rules use; they are
collected in one frozen object so that a caller can change one setting
(for example the name of the story issue type) without touching the
operators.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Status values that mean an issue is finished.
DONE_STATUSES = ("Done", "APPROVE DEFINITION OF DONE")
# Status value of an issue that is blocked.
BLOCKED_STATUS = "Hold"
# Priority buckets: high, medium and low.
HIGH_PRIORITIES = ("Highest", "Very High", "High")
MEDIUM_PRIORITIES = ("Medium",)
LOW_PRIORITIES = ("Lowest", "Low")
# Issue types counted on their own; any other non-null type is "other".
STORY_TYPE = "Story"
TASK_TYPE = "Task"
BUG_TYPE = "Bug"

# Reporting instant used when a caller gives none.
DEFAULT_AS_OF = _dt.datetime(2025, 2, 5, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Text a report carries when the model could not answer.
FALLBACK_ANSWER = "AI insights unavailable at this time."
# Text a report carries when model commentary is switched off.
DISABLED_ANSWER = "AI insights are not enabled for this run."

# Every character with the Unicode White_Space property, used to trim keys.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class Vocabulary:
    """Settings for the metric rules.

    ``team_under``/``team_unused`` are the team allocation ratios of the
    sprint and manager summaries; ``roster_under`` is the ratio of the
    manager-and-sprint summaries and of member allocation.
    """

    done_statuses: tuple[str, ...] = DONE_STATUSES
    blocked_status: str = BLOCKED_STATUS
    high_priorities: tuple[str, ...] = HIGH_PRIORITIES
    medium_priorities: tuple[str, ...] = MEDIUM_PRIORITIES
    low_priorities: tuple[str, ...] = LOW_PRIORITIES
    story_type: str = STORY_TYPE
    task_type: str = TASK_TYPE
    bug_type: str = BUG_TYPE
    scope_creep_grace_days: int = 5
    team_under: float = 0.9
    team_unused: float = 0.8
    roster_under: float = 0.7
    roster_unused: float = 0.7
    member_over: float = 1.0
    member_under: float = 0.7
    observation_member_over: float = 1.3
    observation_team_unused: float = 0.7
    verdict_under: float = 0.8
    band_danger: float = 70.0
    band_warning: float = 90.0
    backlog_flag: str = "N"
    extra: dict = field(default_factory=dict, compare=False, hash=False)


DEFAULT_VOCABULARY = Vocabulary()
