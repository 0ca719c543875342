-- distinct_capacity
WITH active AS (
  SELECT DISTINCT sprint_name FROM issue_snapshots
  WHERE sprint_end_date > TIMESTAMPTZ '2025-02-05 00:00:00+00' AND sprint_name IS NOT NULL
),
pairs AS (
  SELECT s.*, p.manager AS plan_manager, p.associate_director AS plan_ad, p.director AS plan_dir,
    p.senior_director AS plan_sd, p.total_capacity_story_points AS capacity
  FROM issue_snapshots s JOIN capacity_plan p ON regexp_replace(upper(s.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') = regexp_replace(upper(p.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AND s.sprint_name = p.current_sprint
  WHERE s.backlog = 'N' AND s.sprint_name IN (SELECT sprint_name FROM active)
)
SELECT plan_manager AS manager, sum(DISTINCT capacity) AS team_capacity FROM pairs GROUP BY plan_manager
