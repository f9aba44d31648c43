-- uses: clean
WITH s AS (
    SELECT g.region, count(*) AS n, count(CASE WHEN c.sla_breached_recalc = 'Yes' THEN 1 END) AS b
    FROM clean c LEFT JOIN support_group g ON g.group_name = c.assignment_group
    WHERE c.state IN ('Resolved', 'Closed')
    GROUP BY g.region
)
SELECT region, CAST(n AS BIGINT) AS total, CAST(b AS BIGINT) AS breached, {{pct1:b, n}} AS breach_rate_pct
FROM s
ORDER BY region ASC NULLS FIRST
