-- uses: clean
SELECT c.sys_id, c.priority, c.state, c.category, c.assignment_group, c.sla_breached,
       CAST(coalesce(p.target_hrs, 24) AS BIGINT) AS sla_target_hrs
FROM clean c LEFT JOIN sla_policy p ON p.priority = c.priority
