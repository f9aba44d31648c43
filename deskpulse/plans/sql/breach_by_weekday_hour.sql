-- uses: clean
WITH p AS (
    SELECT {{ts:opened_at}} AS o, sla_breached_recalc FROM clean WHERE state IN ('Resolved', 'Closed')
),
g AS (
    SELECT isodow(o) AS weekday, hour(o) AS hour, count(*) AS n,
           count(CASE WHEN sla_breached_recalc = 'Yes' THEN 1 END) AS b
    FROM p WHERE o IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(weekday AS BIGINT) AS weekday, CAST(hour AS BIGINT) AS hour, CAST(n AS BIGINT) AS total,
       CAST(b AS BIGINT) AS breached, {{pct1:b, n}} AS breach_rate_pct
FROM g
ORDER BY weekday, hour
