-- uses: events
WITH s AS (
    SELECT sys_id, new_value, changed_at,
           lead(changed_at) OVER (PARTITION BY sys_id ORDER BY changed_at, audit_id) AS nxt
    FROM events WHERE field_name = 'state'
),
m AS (
    SELECT sys_id, min(changed_at) AS st, min(CASE WHEN new_value = 'Resolved' THEN changed_at END) AS res
    FROM s GROUP BY sys_id
),
h AS (
    SELECT s.sys_id, sum(epoch_us(least(s.nxt, m.res)) - epoch_us(s.changed_at)) AS hold_us
    FROM s JOIN m USING (sys_id)
    WHERE s.new_value = 'On Hold' AND s.nxt IS NOT NULL AND s.changed_at < m.res
    GROUP BY s.sys_id
)
SELECT m.sys_id, (epoch_us(res) - epoch_us(st)) / 3600000000.0 AS gross_hours,
       coalesce(hold_us, 0) / 3600000000.0 AS hold_hours,
       (epoch_us(res) - epoch_us(st)) / 3600000000.0 - coalesce(hold_us, 0) / 3600000000.0 AS net_hours
FROM m LEFT JOIN h USING (sys_id)
WHERE res IS NOT NULL
