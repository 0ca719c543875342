-- exclude_backlog
SELECT issue_key, sprint_name, execution_timestamp, backlog, status, story_points FROM issue_snapshots WHERE backlog = 'N'
