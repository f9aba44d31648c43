WITH d AS (
    SELECT *, CASE WHEN regexp_full_match(sys_updated_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_cast(sys_updated_on AS TIMESTAMP) END AS ts,
           trim(coalesce(sys_id, ''), ' ') <> '' AS key_ok
    FROM incident_delta
),
b AS (
    SELECT batch_no, count(*) AS n_rows, count(DISTINCT CASE WHEN key_ok THEN sys_id END) AS n_keys,
           count(DISTINCT (sys_id, number, opened_at, resolved_at, priority, state, category, subcategory,
                           assigned_to, assignment_group, opened_by, location, impact, urgency,
                           resolution_time_hrs, sla_breached, short_description, reopen_count, close_notes,
                           sys_updated_on)) AS n_distinct,
           max(ts) AS max_ts
    FROM d GROUP BY batch_no
),
lim AS (
    SELECT batch_no, max(max_ts) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM b
),
late AS (
    SELECT d.batch_no, count(CASE WHEN d.ts < l.prev_max THEN 1 END) AS n_late FROM d JOIN lim l USING (batch_no)
    GROUP BY d.batch_no
),
firstb AS (
    SELECT sys_id, min(batch_no) AS fb FROM d WHERE key_ok GROUP BY sys_id
),
newk AS (
    SELECT fb AS batch_no, count(*) AS n_new FROM firstb
    WHERE sys_id NOT IN (SELECT sys_id FROM incident_export WHERE trim(coalesce(sys_id, ''), ' ') <> '')
    GROUP BY fb
)
SELECT b.batch_no, CAST(n_rows AS BIGINT) AS rows, CAST(n_keys AS BIGINT) AS keys,
       CAST(coalesce(n_new, 0) AS BIGINT) AS new_keys, CAST(n_rows - n_distinct AS BIGINT) AS redelivered,
       CAST(coalesce(n_late, 0) AS BIGINT) AS late_rows
FROM b LEFT JOIN newk USING (batch_no) LEFT JOIN late USING (batch_no)
ORDER BY batch_no
