-- member_capacity
SELECT regexp_replace(upper(employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AS employee_key, current_sprint, max(total_capacity_story_points) AS member_capacity,
  count(*) AS plan_rows
FROM capacity_plan WHERE employee_id IS NOT NULL AND current_sprint IS NOT NULL GROUP BY ALL
