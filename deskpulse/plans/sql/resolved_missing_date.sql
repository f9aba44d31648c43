SELECT CAST(count(*) AS BIGINT) AS resolved_missing_date
FROM incident_export
WHERE lower(trim(coalesce(state, ''), ' ')) IN ('resolved', 'closed')
  AND (trim(coalesce(resolved_at, ''), ' ') = '' OR lower(trim(resolved_at, ' ')) IN ('null', 'n/a', 'na'))
