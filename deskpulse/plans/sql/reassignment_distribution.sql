-- uses: events
WITH t AS (SELECT sys_id, count(CASE WHEN field_name = 'assignment_group' THEN 1 END) AS changes
           FROM events GROUP BY sys_id)
SELECT CAST(changes AS BIGINT) AS changes, CAST(count(*) AS BIGINT) AS tickets
FROM t GROUP BY changes ORDER BY changes
