-- uses: events
WITH s AS (
    SELECT sys_id, new_value AS state, changed_at,
           lead(changed_at) OVER (PARTITION BY sys_id ORDER BY changed_at, audit_id) AS nxt
    FROM events WHERE field_name = 'state'
)
SELECT sys_id, state, CAST(count(*) AS BIGINT) AS spells,
       CAST(sum((epoch_us(nxt) - epoch_us(changed_at)) // 1000000) AS BIGINT) AS seconds
FROM s WHERE nxt IS NOT NULL
GROUP BY sys_id, state
