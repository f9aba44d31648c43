-- uses: events
WITH s AS (SELECT * FROM events WHERE field_name = 'state'),
d AS (
    SELECT CAST(generate_series AS DATE) AS day
    FROM generate_series((SELECT CAST(min(changed_at) AS DATE) FROM s), (SELECT CAST(max(changed_at) AS DATE) FROM s),
                         INTERVAL 1 DAY)
),
last AS (
    SELECT d.day, s.sys_id,
           arg_max(s.new_value, (s.changed_at, s.audit_id)) AS st
    FROM d JOIN s ON s.changed_at <= CAST(d.day + INTERVAL 1 DAY AS TIMESTAMPTZ)
    GROUP BY d.day, s.sys_id
)
SELECT d.day, CAST(count(l.sys_id) AS BIGINT) AS open_tickets
FROM d LEFT JOIN last l ON l.day = d.day AND l.st NOT IN ('Resolved', 'Closed')
GROUP BY d.day ORDER BY d.day
