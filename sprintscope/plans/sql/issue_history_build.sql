-- issue_history_build
WITH states AS (
  SELECT issue_key, sprint_name, execution_timestamp, status, story_points, assignee, manager, priority, issue_type, backlog FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_key, sprint_name, execution_timestamp ORDER BY execution_timestamp DESC NULLS LAST, story_points DESC NULLS LAST, status DESC NULLS LAST, employee_id DESC NULLS LAST, assignee DESC NULLS LAST, project DESC NULLS LAST, summary DESC NULLS LAST, description DESC NULLS LAST, priority DESC NULLS LAST, labels DESC NULLS LAST, component_s DESC NULLS LAST, fix_version_s DESC NULLS LAST, resolution DESC NULLS LAST, affects_version_s DESC NULLS LAST, created DESC NULLS LAST, creator DESC NULLS LAST, reporter DESC NULLS LAST, issue_type DESC NULLS LAST, subtasks DESC NULLS LAST, spill_over_sprints DESC NULLS LAST, spill_over_count DESC NULLS LAST, most_recent_comment DESC NULLS LAST, email DESC NULLS LAST, sprint_start_date DESC NULLS LAST, sprint_end_date DESC NULLS LAST, backlog DESC NULLS LAST, epic_link DESC NULLS LAST, user_story_type DESC NULLS LAST, compliance_impacts DESC NULLS LAST, acceptance_criteria DESC NULLS LAST, total_capacity_story_points DESC NULLS LAST, manager DESC NULLS LAST, associate_director DESC NULLS LAST, director DESC NULLS LAST, senior_director DESC NULLS LAST) AS rn
    FROM issue_snapshots
  ) WHERE rn = 1
), marked AS (
  SELECT *, row(status, story_points, assignee, manager, priority, issue_type, backlog) IS DISTINCT FROM lag(row(status, story_points, assignee, manager, priority, issue_type, backlog)) OVER w OR row_number() OVER w = 1 AS is_new
  FROM states WINDOW w AS (PARTITION BY issue_key, sprint_name ORDER BY execution_timestamp)
), numbered AS (
  SELECT *, sum(is_new::int) OVER (PARTITION BY issue_key, sprint_name ORDER BY execution_timestamp) AS version FROM marked
), periods AS (
  SELECT issue_key, sprint_name, version, min(execution_timestamp) AS valid_from, count(*) AS extracts_count, status, story_points, assignee, manager, priority, issue_type, backlog
  FROM numbered GROUP BY ALL
)
SELECT issue_key, sprint_name, version, valid_from,
  lead(valid_from) OVER (PARTITION BY issue_key, sprint_name ORDER BY version) AS valid_to, status, story_points, assignee, manager, priority, issue_type, backlog, extracts_count
FROM periods
