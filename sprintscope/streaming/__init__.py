"""Incremental upkeep of the current issue state from arriving snapshots."""
