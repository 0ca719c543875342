-- attach_capacity
WITH cap AS (
  SELECT regexp_replace(upper(employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AS k, current_sprint, max(total_capacity_story_points) AS member_capacity
  FROM capacity_plan WHERE employee_id IS NOT NULL AND current_sprint IS NOT NULL GROUP BY ALL
)
SELECT s.issue_key, s.sprint_name, s.execution_timestamp, s.employee_id, s.manager, c.member_capacity
FROM issue_snapshots s JOIN cap c ON regexp_replace(upper(s.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') = c.k AND s.sprint_name = c.current_sprint
