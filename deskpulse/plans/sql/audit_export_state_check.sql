-- uses: events, clean
WITH l AS (
    SELECT sys_id, arg_max(new_value, (changed_at, audit_id)) AS last_audit_state
    FROM events WHERE field_name = 'state' GROUP BY sys_id
)
SELECT last_audit_state, c.state AS export_state, CAST(count(*) AS BIGINT) AS tickets
FROM l JOIN clean c USING (sys_id)
GROUP BY 1, 2
