-- manager_sprint_nested
WITH active AS (
  SELECT DISTINCT sprint_name FROM issue_snapshots
  WHERE sprint_end_date > TIMESTAMPTZ '2025-02-05 00:00:00+00' AND sprint_name IS NOT NULL
),
pairs AS (
  SELECT s.*, p.manager AS plan_manager, p.associate_director AS plan_ad, p.director AS plan_dir,
    p.senior_director AS plan_sd, p.total_capacity_story_points AS capacity
  FROM issue_snapshots s JOIN capacity_plan p ON regexp_replace(upper(s.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') = regexp_replace(upper(p.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AND s.sprint_name = p.current_sprint
  WHERE s.backlog = 'N' AND s.sprint_name IN (SELECT sprint_name FROM active)
),
t AS (
  SELECT DISTINCT sprint_name, sprint_start_date, sprint_end_date, assignee, employee_id, plan_manager AS manager, email,
    plan_ad, plan_dir, plan_sd, issue_key, story_points, capacity, status, priority, issue_type, created FROM pairs
), fig AS (
  SELECT manager, sprint_name, min(sprint_start_date) AS sprint_start_date, max(sprint_end_date) AS sprint_end_date,
    sum(story_points) AS assigned_points, count(DISTINCT assignee) AS team_members_count,
    count(DISTINCT issue_key) AS total_issues_count, count(*) FILTER (WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')) AS completed_issues_count,
    sum(CASE WHEN status IN ('Done', 'APPROVE DEFINITION OF DONE') THEN story_points ELSE 0 END) AS completed_points, count(*) FILTER (WHERE priority IN ('Highest', 'Very High', 'High')) AS high_priority_count,
    count(*) FILTER (WHERE priority = 'Medium') AS medium_priority_count,
    count(*) FILTER (WHERE priority IN ('Lowest', 'Low')) AS low_priority_count,
    count(*) FILTER (WHERE issue_type = 'Story') AS stories_count,
    count(*) FILTER (WHERE issue_type = 'Task') AS tasks_count,
    count(*) FILTER (WHERE issue_type = 'Bug') AS bugs_count,
    count(*) FILTER (WHERE issue_type NOT IN ('Story', 'Task', 'Bug')) AS others_count
  FROM t GROUP BY manager, sprint_name
), cap AS (SELECT manager, sum(DISTINCT capacity) AS team_capacity FROM t GROUP BY manager
), mem AS (
  SELECT manager, assignee, email, max(capacity) AS capacity_points, sum(story_points) AS assigned_points,
    sum(CASE WHEN status IN ('Done', 'APPROVE DEFINITION OF DONE') THEN story_points ELSE 0 END) AS completed_story_points
  FROM t GROUP BY manager, assignee, email
), mem2 AS (
  SELECT *, round(CASE WHEN assigned_points > 0 THEN completed_story_points / assigned_points * 100 ELSE 0 END, 2) AS rate_of_completion,
    CASE WHEN assigned_points > capacity_points THEN 'OVERALLOCATED' WHEN assigned_points < capacity_points * 0.7 THEN 'UNDERALLOCATED' ELSE 'BALANCED' END AS individual_allocation_status FROM mem
), nest AS (
  SELECT manager, count(*) FILTER (WHERE individual_allocation_status = 'OVERALLOCATED') AS overallocated_individuals_count,
    list({'individual_name': assignee, 'email': email, 'capacity_points': capacity_points, 'assigned_points': assigned_points,
          'completed_story_points': completed_story_points, 'rate_of_completion': rate_of_completion,
          'individual_allocation_status': individual_allocation_status}
         ORDER BY rate_of_completion DESC NULLS LAST, assignee ASC NULLS LAST, email ASC NULLS LAST) AS team_members_performance
  FROM mem2 GROUP BY manager
)
SELECT f.sprint_name, f.sprint_start_date, f.sprint_end_date, f.manager AS manager_name, c.team_capacity, f.assigned_points,
  round(CASE WHEN f.assigned_points > 0 THEN f.completed_points / f.assigned_points * 100 ELSE 0 END, 2) AS team_efficiency,
  round(CASE WHEN c.team_capacity > 0 THEN f.assigned_points / c.team_capacity * 100 ELSE 0 END, 2) AS team_capacity_utilization,
  f.team_members_count, f.total_issues_count, f.completed_issues_count, f.high_priority_count, f.medium_priority_count, f.low_priority_count, f.stories_count, f.tasks_count, f.bugs_count, f.others_count,
  CASE WHEN f.assigned_points > c.team_capacity THEN 'OVERALLOCATED' WHEN f.assigned_points < c.team_capacity * 0.7 THEN 'UNDERALLOCATED' ELSE 'BALANCED' END AS team_allocation_status,
  CASE WHEN f.assigned_points < c.team_capacity * 0.7 THEN c.team_capacity - f.assigned_points ELSE 0 END AS unused_capacity,
  n.overallocated_individuals_count, n.team_members_performance
FROM fig f LEFT JOIN cap c ON f.manager IS NOT DISTINCT FROM c.manager LEFT JOIN nest n ON f.manager IS NOT DISTINCT FROM n.manager
