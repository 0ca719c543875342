-- manager_sprint_members_per_sprint
WITH active AS (
  SELECT DISTINCT sprint_name FROM issue_snapshots
  WHERE sprint_end_date > TIMESTAMPTZ '2025-02-05 00:00:00+00' AND sprint_name IS NOT NULL
),
cap_sbase AS (
  SELECT regexp_replace(upper(employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AS k, current_sprint, manager, max(total_capacity_story_points) AS member_capacity
  FROM capacity_plan WHERE employee_id IS NOT NULL AND current_sprint IS NOT NULL
  GROUP BY ALL
), paired_sbase AS (
  SELECT s.sprint_name, s.issue_key, s.sprint_start_date, s.sprint_end_date, s.assignee, s.employee_id, s.email, s.manager, s.story_points, c.member_capacity, s.status, s.priority, s.issue_type, s.created, s.execution_timestamp
  FROM issue_snapshots s
  JOIN cap_sbase c ON regexp_replace(upper(s.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') = c.k AND s.sprint_name = c.current_sprint AND s.manager = c.manager
  WHERE s.backlog = 'N' AND s.sprint_name IN (SELECT sprint_name FROM active)
), sbase AS (
  SELECT sprint_name, issue_key, sprint_start_date, sprint_end_date, assignee, employee_id, email, manager, story_points, member_capacity, status, priority, issue_type, created, execution_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_key, sprint_name ORDER BY execution_timestamp DESC NULLS LAST, story_points DESC NULLS LAST, status DESC NULLS LAST, employee_id DESC NULLS LAST, assignee DESC NULLS LAST, email DESC NULLS LAST, manager DESC NULLS LAST, priority DESC NULLS LAST, issue_type DESC NULLS LAST, created DESC NULLS LAST, sprint_start_date DESC NULLS LAST, sprint_end_date DESC NULLS LAST) AS rn
    FROM paired_sbase
  ) WHERE rn = 1
),
ms_agg AS (
  SELECT manager, sprint_name, min(sprint_start_date) AS sprint_start_date, max(sprint_end_date) AS sprint_end_date,
    sum(story_points) AS assigned_points, count(DISTINCT assignee) AS team_members_count,
    count(DISTINCT issue_key) AS total_issues_count,
    count(*) FILTER (WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')) AS completed_issues_count, count(*) FILTER (WHERE priority IN ('Highest', 'Very High', 'High')) AS high_priority_count,
    count(*) FILTER (WHERE priority = 'Medium') AS medium_priority_count,
    count(*) FILTER (WHERE priority IN ('Lowest', 'Low')) AS low_priority_count,
    count(*) FILTER (WHERE issue_type = 'Story') AS stories_count,
    count(*) FILTER (WHERE issue_type = 'Task') AS tasks_count,
    count(*) FILTER (WHERE issue_type = 'Bug') AS bugs_count,
    count(*) FILTER (WHERE issue_type NOT IN ('Story', 'Task', 'Bug')) AS others_count
  FROM sbase GROUP BY manager, sprint_name
), ms_cap AS (
  SELECT manager, current_sprint, sum(total_capacity_story_points) AS team_capacity FROM capacity_plan
  WHERE current_sprint IN (SELECT sprint_name FROM active) GROUP BY manager, current_sprint
), msf AS (
  SELECT a.sprint_name, a.sprint_start_date, a.sprint_end_date, a.manager AS manager_name, c.team_capacity,
    a.assigned_points, round(CASE WHEN a.assigned_points > 0 THEN a.completed_issues_count / a.assigned_points * 100 ELSE 0 END, 2) AS team_efficiency,
    round(CASE WHEN c.team_capacity > 0 THEN a.assigned_points / c.team_capacity * 100 ELSE 0 END, 2) AS team_capacity_utilization,
    a.team_members_count, a.total_issues_count, a.completed_issues_count, a.high_priority_count, a.medium_priority_count, a.low_priority_count, a.stories_count, a.tasks_count, a.bugs_count, a.others_count,
    CASE WHEN a.assigned_points > c.team_capacity THEN 'OVERALLOCATED' WHEN a.assigned_points < c.team_capacity * 0.7 THEN 'UNDERALLOCATED' ELSE 'BALANCED' END AS team_allocation_status,
    CASE WHEN a.assigned_points < c.team_capacity * 0.7 THEN c.team_capacity - a.assigned_points ELSE 0 END AS unused_capacity
  FROM ms_agg a LEFT JOIN ms_cap c ON a.manager = c.manager AND a.sprint_name = c.current_sprint
),
alloc AS (
  SELECT manager, sprint_name, assignee, email, max(member_capacity) AS capacity_points, sum(story_points) AS assigned_points,
    sum(CASE WHEN status IN ('Done', 'APPROVE DEFINITION OF DONE') THEN story_points ELSE 0 END) AS completed_story_points,
    round(CASE WHEN sum(story_points) > 0 THEN count(*) FILTER (WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')) / sum(story_points) * 100 ELSE 0 END, 2) AS rate_of_completion,
    CASE WHEN sum(story_points) > max(member_capacity) THEN 'OVERALLOCATED' WHEN sum(story_points) < max(member_capacity) * 0.7 THEN 'UNDERALLOCATED' ELSE 'BALANCED' END AS individual_allocation_status
  FROM sbase GROUP BY manager, sprint_name, assignee, email
),
rost AS (
  SELECT manager, sprint_name, count(*) FILTER (WHERE individual_allocation_status = 'OVERALLOCATED') AS n, coalesce(list(assignee ORDER BY assignee ASC NULLS LAST) FILTER (WHERE individual_allocation_status = 'OVERALLOCATED'), []) AS names
  FROM alloc GROUP BY manager, sprint_name
)
SELECT f.manager_name, f.sprint_name, f.assigned_points, f.team_capacity, f.team_allocation_status,
  {'count': coalesce(r.n, 0), 'names': coalesce(r.names, [])} AS overallocated_individuals
FROM msf f LEFT JOIN rost r ON f.manager_name = r.manager AND f.sprint_name = r.sprint_name
