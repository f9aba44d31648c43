SELECT sla_breached, CAST(count(*) AS BIGINT) AS count
FROM incident_export
GROUP BY sla_breached
ORDER BY count DESC, sla_breached ASC NULLS FIRST
