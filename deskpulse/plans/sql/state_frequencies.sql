SELECT state, CAST(count(*) AS BIGINT) AS count
FROM incident_export
GROUP BY state
ORDER BY count DESC, state ASC NULLS FIRST
