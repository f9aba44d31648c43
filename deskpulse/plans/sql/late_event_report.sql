-- uses: events
SELECT CAST(changed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(CASE WHEN (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 > 3600 THEN 1 END) AS BIGINT)
           AS late_events,
       CAST(max((epoch_us(received_at) - epoch_us(changed_at)) // 1000000) AS BIGINT) AS max_lag_seconds
FROM events GROUP BY 1 ORDER BY 1
