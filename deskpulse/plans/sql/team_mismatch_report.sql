-- uses: clean
WITH names AS (
    SELECT r.display_name, CASE WHEN count(*) > 1 THEN 'Ambiguous' ELSE min(g.group_name) END AS team
    FROM agent_roster r LEFT JOIN support_group g ON g.group_id = r.group_id
    GROUP BY r.display_name
)
SELECT n.team AS roster_team, c.assignment_group AS ticket_team, CAST(count(*) AS BIGINT) AS tickets
FROM clean c JOIN names n ON n.display_name = c.assigned_to
WHERE n.team <> 'Ambiguous' AND n.team <> c.assignment_group
GROUP BY 1, 2
ORDER BY tickets DESC, roster_team, ticket_team
