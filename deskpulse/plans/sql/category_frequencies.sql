SELECT category, CAST(count(*) AS BIGINT) AS count
FROM incident_export
GROUP BY category
ORDER BY count DESC, category ASC NULLS FIRST
