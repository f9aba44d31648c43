-- uses: clean
WITH names AS (
    SELECT r.display_name, CASE WHEN count(*) > 1 THEN 'Ambiguous' ELSE min(g.group_name) END AS team
    FROM agent_roster r LEFT JOIN support_group g ON g.group_id = r.group_id
    GROUP BY r.display_name
),
t AS (
    SELECT coalesce(n.team, 'Unmatched') AS roster_team, c.sla_breached_recalc
    FROM clean c LEFT JOIN names n ON n.display_name = c.assigned_to
    WHERE c.state IN ('Resolved', 'Closed')
),
s AS (SELECT roster_team, count(*) AS n, count(CASE WHEN sla_breached_recalc = 'Yes' THEN 1 END) AS b FROM t GROUP BY 1)
SELECT roster_team, CAST(n AS BIGINT) AS total, CAST(b AS BIGINT) AS breached, {{pct1:b, n}} AS breach_rate_pct
FROM s
ORDER BY breach_rate_pct DESC, roster_team
