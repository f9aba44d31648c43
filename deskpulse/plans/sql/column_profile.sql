-- One row per export column, in table order.
SELECT column_name, nulls, blanks, distinct_values, max_length FROM (
SELECT 0 AS pos, 'sys_id' AS column_name,
       CAST(count(*) - count(sys_id) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(sys_id AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT sys_id) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(sys_id AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 1 AS pos, 'number' AS column_name,
       CAST(count(*) - count(number) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(number AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT number) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(number AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 2 AS pos, 'opened_at' AS column_name,
       CAST(count(*) - count(opened_at) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(opened_at AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT opened_at) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(opened_at AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 3 AS pos, 'resolved_at' AS column_name,
       CAST(count(*) - count(resolved_at) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(resolved_at AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT resolved_at) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(resolved_at AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 4 AS pos, 'priority' AS column_name,
       CAST(count(*) - count(priority) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(priority AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT priority) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(priority AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 5 AS pos, 'state' AS column_name,
       CAST(count(*) - count(state) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(state AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT state) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(state AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 6 AS pos, 'category' AS column_name,
       CAST(count(*) - count(category) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(category AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT category) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(category AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 7 AS pos, 'subcategory' AS column_name,
       CAST(count(*) - count(subcategory) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(subcategory AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT subcategory) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(subcategory AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 8 AS pos, 'assigned_to' AS column_name,
       CAST(count(*) - count(assigned_to) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(assigned_to AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT assigned_to) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(assigned_to AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 9 AS pos, 'assignment_group' AS column_name,
       CAST(count(*) - count(assignment_group) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(assignment_group AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT assignment_group) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(assignment_group AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 10 AS pos, 'opened_by' AS column_name,
       CAST(count(*) - count(opened_by) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(opened_by AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT opened_by) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(opened_by AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 11 AS pos, 'location' AS column_name,
       CAST(count(*) - count(location) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(location AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT location) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(location AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 12 AS pos, 'impact' AS column_name,
       CAST(count(*) - count(impact) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(impact AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT impact) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(impact AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 13 AS pos, 'urgency' AS column_name,
       CAST(count(*) - count(urgency) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(urgency AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT urgency) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(urgency AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 14 AS pos, 'resolution_time_hrs' AS column_name,
       CAST(count(*) - count(resolution_time_hrs) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(resolution_time_hrs AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT resolution_time_hrs) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(resolution_time_hrs AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 15 AS pos, 'sla_breached' AS column_name,
       CAST(count(*) - count(sla_breached) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(sla_breached AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT sla_breached) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(sla_breached AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 16 AS pos, 'short_description' AS column_name,
       CAST(count(*) - count(short_description) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(short_description AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT short_description) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(short_description AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 17 AS pos, 'reopen_count' AS column_name,
       CAST(count(*) - count(reopen_count) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(reopen_count AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT reopen_count) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(reopen_count AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 18 AS pos, 'close_notes' AS column_name,
       CAST(count(*) - count(close_notes) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(close_notes AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT close_notes) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(close_notes AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 19 AS pos, 'source_file' AS column_name,
       CAST(count(*) - count(source_file) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(source_file AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT source_file) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(source_file AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
UNION ALL
SELECT 20 AS pos, 'load_seq' AS column_name,
       CAST(count(*) - count(load_seq) AS BIGINT) AS nulls,
       CAST(count(CASE WHEN regexp_full_match(CAST(load_seq AS VARCHAR), '[ \t\n\x0b\f\r]*') THEN 1 END) AS BIGINT) AS blanks,
       CAST(count(DISTINCT load_seq) AS BIGINT) AS distinct_values,
       CAST(max(length(CAST(load_seq AS VARCHAR))) AS BIGINT) AS max_length
FROM incident_export
)
ORDER BY pos
