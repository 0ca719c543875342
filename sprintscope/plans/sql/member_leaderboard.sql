-- member_leaderboard
WITH active AS (
  SELECT DISTINCT sprint_name FROM issue_snapshots
  WHERE sprint_end_date > TIMESTAMPTZ '2025-02-05 00:00:00+00' AND sprint_name IS NOT NULL
),
lb_t AS (
  SELECT DISTINCT s.assignee, s.email, p.manager, s.story_points, p.total_capacity_story_points AS capacity, s.status
  FROM issue_snapshots s
  JOIN capacity_plan p ON regexp_replace(upper(s.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') = regexp_replace(upper(p.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AND s.sprint_name = p.current_sprint
  WHERE s.sprint_name IN (SELECT sprint_name FROM active) AND s.backlog = 'N'
    AND s.assignee IS NOT NULL AND s.assignee <> ''
), lb AS (
  SELECT manager, assignee, email, max(capacity) AS capacity, sum(story_points) AS story_points,
    coalesce(sum(CASE WHEN status IN ('Done', 'APPROVE DEFINITION OF DONE') THEN story_points ELSE 0 END), 0) AS completed_story_points,
    round(CASE WHEN sum(story_points) > 0 THEN sum(CASE WHEN status IN ('Done', 'APPROVE DEFINITION OF DONE') THEN story_points ELSE 0 END) / sum(story_points) * 100 ELSE 0 END, 2) AS completion_rate
  FROM lb_t GROUP BY manager, assignee, email
)
SELECT manager, assignee, email, capacity, story_points, completed_story_points, completion_rate FROM lb
