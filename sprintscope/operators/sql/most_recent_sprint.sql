-- most_recent_sprint
SELECT sprint_name, sprint_end_date FROM issue_snapshots WHERE sprint_name IS NOT NULL AND sprint_end_date IS NOT NULL ORDER BY sprint_end_date DESC, sprint_name ASC LIMIT 1
