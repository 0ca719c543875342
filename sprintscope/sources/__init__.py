"""Readers, ingest jobs and the outbox sink."""

from sprintscope.sources.tables import (
    read_contacts,
    read_plan,
    read_replies,
    read_rules,
    read_snapshots,
)

__all__ = ["read_contacts", "read_plan", "read_replies", "read_rules", "read_snapshots"]
