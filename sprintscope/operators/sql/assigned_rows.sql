-- assigned_rows
SELECT issue_key, sprint_name, execution_timestamp, assignee, manager FROM issue_snapshots WHERE assignee IS NOT NULL AND assignee <> ''
