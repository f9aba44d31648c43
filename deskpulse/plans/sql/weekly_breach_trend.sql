-- uses: clean
WITH p AS (
    SELECT {{ts:opened_at}} AS o, sla_breached_recalc FROM clean WHERE state IN ('Resolved', 'Closed')
),
w AS (
    SELECT CAST(date_trunc('week', o) AS DATE) AS week_start, count(*) AS n,
           count(CASE WHEN sla_breached_recalc = 'Yes' THEN 1 END) AS b
    FROM p WHERE o IS NOT NULL GROUP BY 1
)
SELECT week_start, CAST(n AS BIGINT) AS total, CAST(b AS BIGINT) AS breached, {{pct1:b, n}} AS breach_rate_pct,
       (SELECT {{pct1:sum(w2.b), sum(w2.n)}} FROM w w2
        WHERE w2.week_start BETWEEN w.week_start - INTERVAL 21 DAY AND w.week_start) AS rolling_4w_breach_pct
FROM w
ORDER BY week_start
