-- attach_org
SELECT s.issue_key, s.sprint_name, s.execution_timestamp, s.employee_id, p.manager, p.associate_director,
  p.director, p.senior_director, p.total_capacity_story_points AS capacity
FROM issue_snapshots s JOIN capacity_plan p ON regexp_replace(upper(s.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') = regexp_replace(upper(p.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AND s.sprint_name = p.current_sprint
