-- team_capacity
WITH active AS (
  SELECT DISTINCT sprint_name FROM issue_snapshots
  WHERE sprint_end_date > TIMESTAMPTZ '2025-02-05 00:00:00+00' AND sprint_name IS NOT NULL
)
SELECT manager, current_sprint, sum(total_capacity_story_points) AS team_capacity FROM capacity_plan WHERE current_sprint IN (SELECT sprint_name FROM active) GROUP BY manager, current_sprint
