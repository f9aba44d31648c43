SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT sys_id) AS BIGINT) AS unique_sys_ids,
       CAST(count(*) - count(DISTINCT sys_id) AS BIGINT) AS duplicate_sys_ids
FROM incident_export
