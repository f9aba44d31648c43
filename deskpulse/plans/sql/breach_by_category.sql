-- uses: clean
WITH t AS (
    SELECT category, count(*) AS n, count(CASE WHEN sla_breached_recalc = 'Yes' THEN 1 END) AS b,
           {{mean1:calc_resolution_hrs}} AS hrs
    FROM clean
    WHERE state IN ('Resolved', 'Closed')
    GROUP BY category
)
SELECT category, CAST(n AS BIGINT) AS total_incidents, CAST(b AS BIGINT) AS breached,
       {{pct1:b, n}} AS breach_rate_pct, CAST(hrs AS DOUBLE) AS avg_resolution_hrs
FROM t
ORDER BY breach_rate_pct DESC, category ASC NULLS FIRST
