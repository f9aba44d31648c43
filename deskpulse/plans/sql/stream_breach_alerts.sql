-- uses: events, clean
WITH f AS (
    SELECT sys_id, min(changed_at) AS st, min(CASE WHEN new_value = 'Resolved' THEN changed_at END) AS res
    FROM events WHERE field_name = 'state' GROUP BY sys_id
),
e AS (SELECT max(changed_at) AS stream_end FROM events),
d AS (SELECT f.sys_id, c.priority, f.st + to_hours(c.sla_target_hrs) AS due_at, f.res FROM f JOIN clean c USING (sys_id))
SELECT sys_id, priority, timezone('UTC', due_at) AS due_at, timezone('UTC', res) AS resolved_at
FROM d, e
WHERE due_at <= stream_end AND (res IS NULL OR res > due_at)
