SELECT CAST(count(*) AS BIGINT) AS total_rows_loaded FROM incident_export
