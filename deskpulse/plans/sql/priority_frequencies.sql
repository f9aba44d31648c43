SELECT priority, CAST(count(*) AS BIGINT) AS count
FROM incident_export
GROUP BY priority
ORDER BY count DESC, priority ASC NULLS FIRST
