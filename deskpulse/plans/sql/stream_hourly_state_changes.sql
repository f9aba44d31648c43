-- uses: events
SELECT date_trunc('hour', timezone('UTC', changed_at)) AS window_start, new_value, CAST(count(*) AS BIGINT) AS changes
FROM events WHERE field_name = 'state'
GROUP BY 1, 2
