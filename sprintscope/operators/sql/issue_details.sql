-- issue_details
WITH details AS (
  SELECT project, issue_key, summary, description, priority, array_to_string(labels, ', ') AS labels, array_to_string(component_s, ', ') AS component_s, array_to_string(fix_version_s, ', ') AS fix_version_s, resolution, array_to_string(affects_version_s, ', ') AS affects_version_s, created, creator, reporter, issue_type, status, array_to_string(subtasks, ', ') AS subtasks, array_to_string(spill_over_sprints, ', ') AS spill_over_sprints, spill_over_count, most_recent_comment, assignee, employee_id, email, story_points, sprint_name, sprint_start_date, sprint_end_date, backlog, epic_link, user_story_type, compliance_impacts, acceptance_criteria, total_capacity_story_points, manager, associate_director, director, senior_director, execution_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY sprint_name, issue_key ORDER BY execution_timestamp DESC NULLS LAST, story_points DESC NULLS LAST, status DESC NULLS LAST, employee_id DESC NULLS LAST, assignee DESC NULLS LAST, project DESC NULLS LAST, summary DESC NULLS LAST, description DESC NULLS LAST, priority DESC NULLS LAST, labels DESC NULLS LAST, component_s DESC NULLS LAST, fix_version_s DESC NULLS LAST, resolution DESC NULLS LAST, affects_version_s DESC NULLS LAST, created DESC NULLS LAST, creator DESC NULLS LAST, reporter DESC NULLS LAST, issue_type DESC NULLS LAST, subtasks DESC NULLS LAST, spill_over_sprints DESC NULLS LAST, spill_over_count DESC NULLS LAST, most_recent_comment DESC NULLS LAST, email DESC NULLS LAST, sprint_start_date DESC NULLS LAST, sprint_end_date DESC NULLS LAST, backlog DESC NULLS LAST, epic_link DESC NULLS LAST, user_story_type DESC NULLS LAST, compliance_impacts DESC NULLS LAST, acceptance_criteria DESC NULLS LAST, total_capacity_story_points DESC NULLS LAST, manager DESC NULLS LAST, associate_director DESC NULLS LAST, director DESC NULLS LAST, senior_director DESC NULLS LAST) AS rn
    FROM issue_snapshots WHERE backlog = 'N'
  ) WHERE rn = 1
)
SELECT * FROM details
