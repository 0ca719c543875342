-- named_sprints
SELECT DISTINCT sprint_name FROM issue_snapshots WHERE sprint_name IN ('PLAT_2025_S05', 'plat_2025_s05', 'NO_SUCH_SPRINT')
