-- time_in_status
WITH states AS (
  SELECT issue_key, sprint_name, execution_timestamp, status, story_points, assignee, manager, priority, issue_type, backlog FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_key, sprint_name, execution_timestamp ORDER BY execution_timestamp DESC NULLS LAST, story_points DESC NULLS LAST, status DESC NULLS LAST, employee_id DESC NULLS LAST, assignee DESC NULLS LAST, project DESC NULLS LAST, summary DESC NULLS LAST, description DESC NULLS LAST, priority DESC NULLS LAST, labels DESC NULLS LAST, component_s DESC NULLS LAST, fix_version_s DESC NULLS LAST, resolution DESC NULLS LAST, affects_version_s DESC NULLS LAST, created DESC NULLS LAST, creator DESC NULLS LAST, reporter DESC NULLS LAST, issue_type DESC NULLS LAST, subtasks DESC NULLS LAST, spill_over_sprints DESC NULLS LAST, spill_over_count DESC NULLS LAST, most_recent_comment DESC NULLS LAST, email DESC NULLS LAST, sprint_start_date DESC NULLS LAST, sprint_end_date DESC NULLS LAST, backlog DESC NULLS LAST, epic_link DESC NULLS LAST, user_story_type DESC NULLS LAST, compliance_impacts DESC NULLS LAST, acceptance_criteria DESC NULLS LAST, total_capacity_story_points DESC NULLS LAST, manager DESC NULLS LAST, associate_director DESC NULLS LAST, director DESC NULLS LAST, senior_director DESC NULLS LAST) AS rn
    FROM issue_snapshots
  ) WHERE rn = 1
), stays AS (
  SELECT s.*, lead(execution_timestamp) OVER (PARTITION BY issue_key, sprint_name ORDER BY execution_timestamp) AS next_at,
    max(execution_timestamp) OVER (PARTITION BY sprint_name) AS newest
  FROM states s WHERE sprint_name IS NOT NULL
), issues AS (
  SELECT sprint_name, status, issue_key, sum(epoch_us(coalesce(next_at, newest)) - epoch_us(execution_timestamp)) AS micros,
    bool_or(next_at IS NULL) AS is_now
  FROM stays WHERE backlog = 'N' GROUP BY ALL
)
SELECT sprint_name, status, count(*) AS issues_count, count(*) FILTER (WHERE is_now) AS issues_now,
  sum(micros) / 3600000000 AS total_hours, median(micros / 3600000000) AS median_hours, max(micros) / 3600000000 AS longest_hours
FROM issues GROUP BY ALL
