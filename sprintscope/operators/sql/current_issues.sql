-- current_issues
WITH active AS (
  SELECT DISTINCT sprint_name FROM issue_snapshots
  WHERE sprint_end_date > TIMESTAMPTZ '2025-02-05 00:00:00+00' AND sprint_name IS NOT NULL
),
cap_base AS (
  SELECT regexp_replace(upper(employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AS k, current_sprint, max(total_capacity_story_points) AS member_capacity
  FROM capacity_plan WHERE employee_id IS NOT NULL AND current_sprint IS NOT NULL
  GROUP BY ALL
), paired_base AS (
  SELECT s.sprint_name, s.issue_key, s.sprint_start_date, s.sprint_end_date, s.assignee, s.employee_id, s.email, s.manager, s.story_points, c.member_capacity, s.status, s.priority, s.issue_type, s.created, s.execution_timestamp
  FROM issue_snapshots s
  JOIN cap_base c ON regexp_replace(upper(s.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') = c.k AND s.sprint_name = c.current_sprint
  WHERE s.backlog = 'N' AND s.sprint_name IN (SELECT sprint_name FROM active)
), base AS (
  SELECT sprint_name, issue_key, sprint_start_date, sprint_end_date, assignee, employee_id, email, manager, story_points, member_capacity, status, priority, issue_type, created, execution_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_key, sprint_name ORDER BY execution_timestamp DESC NULLS LAST, story_points DESC NULLS LAST, status DESC NULLS LAST, employee_id DESC NULLS LAST, assignee DESC NULLS LAST, email DESC NULLS LAST, manager DESC NULLS LAST, priority DESC NULLS LAST, issue_type DESC NULLS LAST, created DESC NULLS LAST, sprint_start_date DESC NULLS LAST, sprint_end_date DESC NULLS LAST) AS rn
    FROM paired_base
  ) WHERE rn = 1
)
SELECT sprint_name, issue_key, sprint_start_date, sprint_end_date, assignee, employee_id, email, manager, story_points, member_capacity, status, priority, issue_type, created, execution_timestamp FROM base
