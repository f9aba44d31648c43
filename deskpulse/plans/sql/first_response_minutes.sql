-- uses: events
WITH m AS (
    SELECT sys_id, min(changed_at) AS created_at,
           min(CASE WHEN new_value = 'In Progress' THEN changed_at END) AS first_work_at
    FROM events WHERE field_name = 'state' GROUP BY sys_id
)
SELECT sys_id, timezone('UTC', created_at) AS created_at, timezone('UTC', first_work_at) AS first_work_at, (epoch_us(first_work_at) - epoch_us(created_at)) / 60000000.0 AS minutes
FROM m WHERE first_work_at IS NOT NULL
