-- uses: events
WITH s AS (
    SELECT sys_id, arg_max(new_value, (changed_at, audit_id)) AS st FROM events WHERE field_name = 'state' GROUP BY sys_id
),
t AS (
    SELECT sys_id, arg_max(new_value, (changed_at, audit_id)) AS team FROM events
    WHERE field_name = 'assignment_group' GROUP BY sys_id
)
SELECT t.team, CAST(count(*) AS BIGINT) AS open_tickets
FROM s LEFT JOIN t USING (sys_id)
WHERE s.st NOT IN ('Resolved', 'Closed')
GROUP BY t.team
