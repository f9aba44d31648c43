-- Candidate versions of each non-blank key, export as batch 0, with their order.
SELECT * EXCLUDE (src_time),
       src_time IS NOT NULL AS has_time, coalesce(src_time, TIMESTAMP '1970-01-01') AS t
FROM (
    SELECT sys_id, number, opened_at, resolved_at, priority, state, category, subcategory, assigned_to,
           assignment_group, opened_by, location, impact, urgency, resolution_time_hrs, sla_breached,
           short_description, reopen_count, close_notes, CAST(NULL AS TIMESTAMP) AS src_time,
           CAST(0 AS BIGINT) AS batch_no, load_seq
    FROM incident_export WHERE trim(coalesce(sys_id, ''), ' ') <> ''
    UNION ALL
    SELECT sys_id, number, opened_at, resolved_at, priority, state, category, subcategory, assigned_to,
           assignment_group, opened_by, location, impact, urgency, resolution_time_hrs, sla_breached,
           short_description, reopen_count, close_notes,
           CASE WHEN regexp_full_match(sys_updated_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_cast(sys_updated_on AS TIMESTAMP) END,
           batch_no, load_seq
    FROM incident_delta WHERE trim(coalesce(sys_id, ''), ' ') <> ''
)
