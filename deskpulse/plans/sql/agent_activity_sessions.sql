-- uses: events
WITH e AS (
    SELECT changed_by, changed_at, sys_id,
           lag(changed_at) OVER (PARTITION BY changed_by ORDER BY changed_at, audit_id) AS prev
    FROM events WHERE changed_by IS NOT NULL
),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR changed_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY changed_by ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM e
)
SELECT changed_by, timezone('UTC', min(changed_at)) AS session_start, timezone('UTC', max(changed_at)) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT sys_id) AS BIGINT) AS tickets
FROM s GROUP BY changed_by, sid
