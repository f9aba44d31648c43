-- uses: clean
WITH c AS (
    SELECT assignment_group, priority, grouping(assignment_group, priority) AS g, count(*) AS n,
           count(CASE WHEN sla_breached_recalc = 'Yes' THEN 1 END) AS b
    FROM clean
    WHERE state IN ('Resolved', 'Closed')
    GROUP BY CUBE (assignment_group, priority)
)
SELECT CASE g WHEN 0 THEN 'cell' WHEN 1 THEN 'team' WHEN 2 THEN 'priority' ELSE 'total' END AS level,
       assignment_group, priority, CAST(n AS BIGINT) AS total, CAST(b AS BIGINT) AS breached,
       {{pct1:b, n}} AS breach_rate_pct
FROM c
