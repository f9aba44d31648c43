-- uses: clean
SELECT CAST(count(*) AS BIGINT) AS total_clean_rows,
       CAST(count(CASE WHEN priority = 'Unknown' THEN 1 END) AS BIGINT) AS unknown_priority,
       CAST(count(CASE WHEN state = 'Unknown' THEN 1 END) AS BIGINT) AS unknown_state,
       CAST(count(CASE WHEN category = 'Unknown' THEN 1 END) AS BIGINT) AS unknown_category,
       CAST(count(CASE WHEN resolved_at IS NULL AND state IN ('Resolved', 'Closed') THEN 1 END) AS BIGINT) AS resolved_missing_date
FROM clean
