-- distinct_versions
SELECT DISTINCT issue_key, sprint_name, assignee, email, story_points, status FROM issue_snapshots
