-- resolve_recipients
WITH active AS (
  SELECT DISTINCT sprint_name FROM issue_snapshots
  WHERE sprint_end_date > TIMESTAMPTZ '2025-02-05 00:00:00+00' AND sprint_name IS NOT NULL
),
cap_base AS (
  SELECT regexp_replace(upper(employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AS k, current_sprint, max(total_capacity_story_points) AS member_capacity
  FROM capacity_plan WHERE employee_id IS NOT NULL AND current_sprint IS NOT NULL
  GROUP BY ALL
), paired_base AS (
  SELECT s.sprint_name, s.issue_key, s.sprint_start_date, s.sprint_end_date, s.assignee, s.employee_id, s.email, s.manager, s.story_points, c.member_capacity, s.status, s.priority, s.issue_type, s.created, s.execution_timestamp
  FROM issue_snapshots s
  JOIN cap_base c ON regexp_replace(upper(s.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') = c.k AND s.sprint_name = c.current_sprint
  WHERE s.backlog = 'N' AND s.sprint_name IN (SELECT sprint_name FROM active)
), base AS (
  SELECT sprint_name, issue_key, sprint_start_date, sprint_end_date, assignee, employee_id, email, manager, story_points, member_capacity, status, priority, issue_type, created, execution_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_key, sprint_name ORDER BY execution_timestamp DESC NULLS LAST, story_points DESC NULLS LAST, status DESC NULLS LAST, employee_id DESC NULLS LAST, assignee DESC NULLS LAST, email DESC NULLS LAST, manager DESC NULLS LAST, priority DESC NULLS LAST, issue_type DESC NULLS LAST, created DESC NULLS LAST, sprint_start_date DESC NULLS LAST, sprint_end_date DESC NULLS LAST) AS rn
    FROM paired_base
  ) WHERE rn = 1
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
sprint_agg AS (
  SELECT sprint_name, min(sprint_start_date) AS sprint_start_date, max(sprint_end_date) AS sprint_end_date,
    sum(story_points) AS assigned_points,
    count(DISTINCT assignee) AS team_members_count, count(DISTINCT issue_key) AS total_issues_count,
    count(*) FILTER (WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')) AS completed_issues_count,
    coalesce(sum(story_points) FILTER (WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')), 0) AS completed_points,
    count(*) FILTER (WHERE date_sub('day', sprint_start_date, created) > 5) AS scope_creep,
    count(*) FILTER (WHERE priority IN ('Highest', 'Very High', 'High')) AS high_priority_count,
    count(*) FILTER (WHERE priority = 'Medium') AS medium_priority_count,
    count(*) FILTER (WHERE priority IN ('Lowest', 'Low')) AS low_priority_count,
    count(*) FILTER (WHERE issue_type = 'Story') AS stories_count,
    count(*) FILTER (WHERE issue_type = 'Task') AS tasks_count,
    count(*) FILTER (WHERE issue_type = 'Bug') AS bugs_count,
    count(*) FILTER (WHERE issue_type NOT IN ('Story', 'Task', 'Bug')) AS others_count
  FROM base GROUP BY sprint_name
), sprint_cap AS (
  SELECT current_sprint, sum(total_capacity_story_points) AS team_capacity FROM capacity_plan GROUP BY current_sprint
), sm AS (
  SELECT a.sprint_name, a.sprint_start_date, a.sprint_end_date, c.team_capacity, a.assigned_points,
    a.team_members_count, a.total_issues_count, a.completed_issues_count, a.scope_creep, a.high_priority_count, a.medium_priority_count, a.low_priority_count, a.stories_count, a.tasks_count, a.bugs_count, a.others_count,
    round(CASE WHEN a.assigned_points > 0 THEN a.completed_issues_count / a.assigned_points * 100 ELSE 0 END, 2) AS team_completion_rate,
    round(CASE WHEN c.team_capacity > 0 THEN a.assigned_points / c.team_capacity * 100 ELSE 0 END, 2) AS team_capacity_utilization,
    CASE WHEN a.assigned_points > c.team_capacity THEN 'OVERALLOCATED' WHEN a.assigned_points < c.team_capacity * 0.9 THEN 'UNDERALLOCATED' ELSE 'BALANCED' END AS team_allocation_status,
    CASE WHEN a.assigned_points < c.team_capacity * 0.8 THEN c.team_capacity - a.assigned_points ELSE 0 END AS unused_capacity,
    a.completed_points
  FROM sprint_agg a LEFT JOIN sprint_cap c ON a.sprint_name = c.current_sprint
),
msm AS (
  SELECT sprint_name, assignee, email, manager, max(member_capacity) AS individual_capacity,
    sum(story_points) AS assigned_points, count(DISTINCT issue_key) AS total_issues_count,
    count(*) FILTER (WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')) AS completed_issues_count,
    round(CASE WHEN sum(story_points) > 0 THEN count(*) FILTER (WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')) / sum(story_points) * 100 ELSE 0 END, 2) AS completion_rate,
    count(*) FILTER (WHERE priority IN ('Highest', 'Very High', 'High')) AS high_priority_count,
    count(*) FILTER (WHERE priority = 'Medium') AS medium_priority_count,
    count(*) FILTER (WHERE priority IN ('Lowest', 'Low')) AS low_priority_count,
    count(*) FILTER (WHERE issue_type = 'Story') AS stories_count,
    count(*) FILTER (WHERE issue_type = 'Task') AS tasks_count,
    count(*) FILTER (WHERE issue_type = 'Bug') AS bugs_count,
    count(*) FILTER (WHERE issue_type NOT IN ('Story', 'Task', 'Bug')) AS others_count
  FROM base GROUP BY sprint_name, assignee, email, manager
),
m_agg AS (
  SELECT manager, sum(story_points) AS assigned_points, count(DISTINCT assignee) AS team_members_count,
    count(DISTINCT issue_key) AS total_issues_count,
    count(*) FILTER (WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')) AS completed_issues_count, count(*) FILTER (WHERE priority IN ('Highest', 'Very High', 'High')) AS high_priority_count,
    count(*) FILTER (WHERE priority = 'Medium') AS medium_priority_count,
    count(*) FILTER (WHERE priority IN ('Lowest', 'Low')) AS low_priority_count,
    count(*) FILTER (WHERE issue_type = 'Story') AS stories_count,
    count(*) FILTER (WHERE issue_type = 'Task') AS tasks_count,
    count(*) FILTER (WHERE issue_type = 'Bug') AS bugs_count,
    count(*) FILTER (WHERE issue_type NOT IN ('Story', 'Task', 'Bug')) AS others_count
  FROM sbase GROUP BY manager
), m_cap AS (
  SELECT manager, sum(total_capacity_story_points) AS team_capacity FROM capacity_plan
  WHERE current_sprint IN (SELECT sprint_name FROM active) GROUP BY manager
), mm AS (
  SELECT a.manager, c.team_capacity, a.assigned_points, a.team_members_count, a.total_issues_count,
    a.completed_issues_count, a.high_priority_count, a.medium_priority_count, a.low_priority_count, a.stories_count, a.tasks_count, a.bugs_count, a.others_count,
    round(CASE WHEN a.assigned_points > 0 THEN a.completed_issues_count / a.assigned_points * 100 ELSE 0 END, 2) AS team_completion_rate,
    round(CASE WHEN c.team_capacity > 0 THEN a.assigned_points / c.team_capacity * 100 ELSE 0 END, 2) AS team_capacity_utilization,
    CASE WHEN a.assigned_points > c.team_capacity THEN 'OVERALLOCATED' WHEN a.assigned_points < c.team_capacity * 0.9 THEN 'UNDERALLOCATED' ELSE 'BALANCED' END AS team_allocation_status,
    CASE WHEN a.assigned_points < c.team_capacity * 0.8 THEN c.team_capacity - a.assigned_points ELSE 0 END AS unused_capacity
  FROM m_agg a LEFT JOIN m_cap c ON a.manager = c.manager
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
lb_t AS (
  SELECT DISTINCT s.assignee, s.email, p.manager, s.story_points, p.total_capacity_story_points AS capacity, s.status
  FROM issue_snapshots s
  JOIN capacity_plan p ON regexp_replace(upper(s.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') = regexp_replace(upper(p.employee_id), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AND s.sprint_name = p.current_sprint
  WHERE s.sprint_name IN (SELECT sprint_name FROM active) AND s.backlog = 'N'
    AND s.assignee IS NOT NULL AND s.assignee <> ''
), lb AS (
  SELECT manager, assignee, email, max(capacity) AS capacity, sum(story_points) AS story_points,
    sum(CASE WHEN status IN ('Done', 'APPROVE DEFINITION OF DONE') THEN story_points ELSE 0 END) AS completed_story_points,
    round(CASE WHEN sum(story_points) > 0 THEN sum(CASE WHEN status IN ('Done', 'APPROVE DEFINITION OF DONE') THEN story_points ELSE 0 END) / sum(story_points) * 100 ELSE 0 END, 2) AS completion_rate
  FROM lb_t GROUP BY manager, assignee, email
),
subjects AS (
  SELECT 'sprint' AS report_kind, sm.sprint_name AS report_key,
    EXISTS (SELECT 1 FROM msm WHERE msm.sprint_name = sm.sprint_name) AS has_members,
    CAST(NULL AS VARCHAR) AS manager, sm.sprint_name
  FROM sm
  UNION ALL
  SELECT 'manager', mm.manager, EXISTS (SELECT 1 FROM msm WHERE msm.manager = mm.manager), mm.manager, NULL FROM mm
  UNION ALL
  SELECT 'manager_sprint', msf.manager_name || ' | ' || msf.sprint_name,
    EXISTS (SELECT 1 FROM lb WHERE lb.manager = msf.manager_name), msf.manager_name, msf.sprint_name FROM msf
),
routes AS (
  SELECT sprint_name, rule_order, recipients FROM (
    SELECT a.sprint_name, r.rule_order, coalesce(r.recipients, []) AS recipients,
      row_number() OVER (PARTITION BY a.sprint_name ORDER BY r.rule_order ASC NULLS LAST, r.pattern ASC NULLS LAST) AS rn
    FROM active a LEFT JOIN routing_rules r ON regexp_matches(a.sprint_name, '^(?:' || r.pattern || ')')
  ) WHERE rn = 1
),
contacts AS (
  SELECT manager, list_sort(list_distinct(list(manager_email))) AS addresses
  FROM manager_contacts WHERE manager_email IS NOT NULL GROUP BY manager
), resolved AS (
  SELECT s.report_kind, s.report_key, s.has_members,
    list_filter(CASE WHEN s.report_kind = 'sprint' THEN coalesce(r.recipients, [])
         ELSE coalesce(c.addresses, ['delivery-leads@example.com']) END, lambda x: x IS NOT NULL) AS recipients
  FROM subjects s LEFT JOIN routes r ON s.report_kind = 'sprint' AND r.sprint_name = s.sprint_name
  LEFT JOIN contacts c ON s.report_kind <> 'sprint' AND c.manager = s.manager
)
SELECT report_kind, report_key, recipients FROM resolved WHERE has_members AND len(recipients) > 0
