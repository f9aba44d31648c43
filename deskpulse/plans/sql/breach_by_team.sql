-- uses: clean
WITH s AS (
    SELECT assignment_group, count(*) AS n, count(CASE WHEN sla_breached_recalc = 'Yes' THEN 1 END) AS b,
           {{mean1:calc_resolution_hrs}} AS hrs
    FROM clean
    WHERE state IN ('Resolved', 'Closed') AND assignment_group <> 'Unknown'
    GROUP BY assignment_group
    HAVING count(*) >= 20
)
SELECT assignment_group, CAST(n AS BIGINT) AS total_incidents, CAST(b AS BIGINT) AS breached,
       {{pct1:b, n}} AS breach_rate_pct, CAST(hrs AS DOUBLE) AS avg_resolution_hrs
FROM s
ORDER BY breach_rate_pct DESC, assignment_group ASC
