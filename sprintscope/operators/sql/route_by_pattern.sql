-- route_by_pattern
WITH active AS (
  SELECT DISTINCT sprint_name FROM issue_snapshots
  WHERE sprint_end_date > TIMESTAMPTZ '2025-02-05 00:00:00+00' AND sprint_name IS NOT NULL
),
routes AS (
  SELECT sprint_name, rule_order, recipients FROM (
    SELECT a.sprint_name, r.rule_order, coalesce(r.recipients, []) AS recipients,
      row_number() OVER (PARTITION BY a.sprint_name ORDER BY r.rule_order ASC NULLS LAST, r.pattern ASC NULLS LAST) AS rn
    FROM active a LEFT JOIN routing_rules r ON regexp_matches(a.sprint_name, '^(?:' || r.pattern || ')')
  ) WHERE rn = 1
)
SELECT sprint_name, rule_order, recipients FROM routes
