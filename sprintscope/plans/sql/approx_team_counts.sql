-- approx_team_counts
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
),
sprint_agg AS (
  SELECT sprint_name, min(sprint_start_date) AS sprint_start_date, max(sprint_end_date) AS sprint_end_date,
    sum(story_points) AS assigned_points,
    count(DISTINCT assignee) AS team_members_count, count(DISTINCT issue_key) AS total_issues_count,
    count(*) FILTER (WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')) AS completed_issues_count,
    coalesce(sum(story_points) FILTER (WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')), 0) AS completed_points,
    count(*) FILTER (WHERE date_sub('day', sprint_start_date, created) > 5) AS scope_creep,
    count(*) FILTER (WHERE priority IN ('Highest', 'Very High', 'High')) AS high_priority_count,
    count(*) FILTER (WHERE priority = 'Medium') AS medium_priority_count,
    count(*) FILTER (WHERE priority IN ('Lowest', 'Low')) AS low_priority_count,
    count(*) FILTER (WHERE issue_type = 'Story') AS stories_count,
    count(*) FILTER (WHERE issue_type = 'Task') AS tasks_count,
    count(*) FILTER (WHERE issue_type = 'Bug') AS bugs_count,
    count(*) FILTER (WHERE issue_type NOT IN ('Story', 'Task', 'Bug')) AS others_count
  FROM base GROUP BY sprint_name
), sprint_cap AS (
  SELECT current_sprint, sum(total_capacity_story_points) AS team_capacity FROM capacity_plan GROUP BY current_sprint
), sm AS (
  SELECT a.sprint_name, a.sprint_start_date, a.sprint_end_date, c.team_capacity, a.assigned_points,
    a.team_members_count, a.total_issues_count, a.completed_issues_count, a.scope_creep, a.high_priority_count, a.medium_priority_count, a.low_priority_count, a.stories_count, a.tasks_count, a.bugs_count, a.others_count,
    round(CASE WHEN a.assigned_points > 0 THEN a.completed_issues_count / a.assigned_points * 100 ELSE 0 END, 2) AS team_completion_rate,
    round(CASE WHEN c.team_capacity > 0 THEN a.assigned_points / c.team_capacity * 100 ELSE 0 END, 2) AS team_capacity_utilization,
    CASE WHEN a.assigned_points > c.team_capacity THEN 'OVERALLOCATED' WHEN a.assigned_points < c.team_capacity * 0.9 THEN 'UNDERALLOCATED' ELSE 'BALANCED' END AS team_allocation_status,
    CASE WHEN a.assigned_points < c.team_capacity * 0.8 THEN c.team_capacity - a.assigned_points ELSE 0 END AS unused_capacity,
    a.completed_points
  FROM sprint_agg a LEFT JOIN sprint_cap c ON a.sprint_name = c.current_sprint
)
SELECT sprint_name, team_members_count AS approx_members, total_issues_count AS approx_issues FROM sm
