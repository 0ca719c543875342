-- epic_release_progress
WITH issues AS (
  SELECT *, status IS NOT NULL AND status IN ('Done', 'APPROVE DEFINITION OF DONE') AS done, backlog IS NOT NULL AND backlog = 'N' AS scheduled FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY execution_timestamp DESC NULLS LAST, story_points DESC NULLS LAST, status DESC NULLS LAST, employee_id DESC NULLS LAST, assignee DESC NULLS LAST, project DESC NULLS LAST, summary DESC NULLS LAST, description DESC NULLS LAST, priority DESC NULLS LAST, labels DESC NULLS LAST, component_s DESC NULLS LAST, fix_version_s DESC NULLS LAST, resolution DESC NULLS LAST, affects_version_s DESC NULLS LAST, created DESC NULLS LAST, creator DESC NULLS LAST, reporter DESC NULLS LAST, issue_type DESC NULLS LAST, subtasks DESC NULLS LAST, spill_over_sprints DESC NULLS LAST, spill_over_count DESC NULLS LAST, most_recent_comment DESC NULLS LAST, email DESC NULLS LAST, sprint_name DESC NULLS LAST, sprint_start_date DESC NULLS LAST, sprint_end_date DESC NULLS LAST, backlog DESC NULLS LAST, epic_link DESC NULLS LAST, user_story_type DESC NULLS LAST, compliance_impacts DESC NULLS LAST, acceptance_criteria DESC NULLS LAST, total_capacity_story_points DESC NULLS LAST, manager DESC NULLS LAST, associate_director DESC NULLS LAST, director DESC NULLS LAST, senior_director DESC NULLS LAST) AS rn
    FROM issue_snapshots
  ) WHERE rn = 1
),
named AS (
  SELECT 'epic' AS kind, epic_link AS name, issue_key FROM issues
  UNION
  SELECT 'release', unnest(fix_version_s), issue_key FROM issues
)
SELECT kind, name, count(*) AS issues_count, count(*) FILTER (done) AS done_issues,
  count(*) FILTER (NOT done AND status = 'Hold') AS blocked_issues,
  count(*) FILTER (NOT done AND NOT scheduled) AS unscheduled_issues,
  count(*) FILTER (story_points IS NULL) AS unestimated_issues,
  coalesce(sum(story_points), 0)::DOUBLE AS total_points,
  coalesce(sum(story_points) FILTER (done), 0)::DOUBLE AS done_points,
  max(sprint_end_date) FILTER (NOT done AND scheduled) AS last_sprint_end
FROM named JOIN issues USING (issue_key) WHERE name <> '' GROUP BY kind, name
