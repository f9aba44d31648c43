-- uses: clean
WITH v AS (
    SELECT priority, calc_resolution_hrs AS x,
           row_number() OVER (PARTITION BY priority ORDER BY calc_resolution_hrs) AS rn,
           count(*) OVER (PARTITION BY priority) AS n
    FROM clean
    WHERE state IN ('Resolved', 'Closed') AND calc_resolution_hrs IS NOT NULL
)
SELECT priority, CAST(max(n) AS BIGINT) AS n,
       max(CASE WHEN rn = CAST(ceil(n * 50 / 100.0) AS BIGINT) THEN x END) AS p50,
       max(CASE WHEN rn = CAST(ceil(n * 90 / 100.0) AS BIGINT) THEN x END) AS p90,
       max(CASE WHEN rn = CAST(ceil(n * 99 / 100.0) AS BIGINT) THEN x END) AS p99
FROM v
GROUP BY priority
ORDER BY priority
