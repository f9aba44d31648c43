SELECT
    CAST(sum(CASE WHEN trim(coalesce(sys_id, ''), ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS null_sys_id,
    CAST(sum(CASE WHEN trim(coalesce(priority, ''), ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS null_priority,
    CAST(sum(CASE WHEN trim(coalesce(state, ''), ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS null_state,
    CAST(sum(CASE WHEN trim(coalesce(category, ''), ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS null_category,
    CAST(sum(CASE WHEN trim(coalesce(resolved_at, ''), ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS null_resolved_at,
    CAST(sum(CASE WHEN trim(coalesce(sla_breached, ''), ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS null_sla_breached,
    CAST(sum(CASE WHEN trim(coalesce(assignment_group, ''), ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS null_assignment_group,
    CAST(sum(CASE WHEN trim(coalesce(resolution_time_hrs, ''), ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS null_resolution_hrs
FROM incident_export
