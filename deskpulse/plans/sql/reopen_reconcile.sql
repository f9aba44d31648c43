-- uses: events, clean
WITH a AS (
    SELECT sys_id, count(CASE WHEN field_name = 'state' AND old_value = 'Resolved' AND new_value = 'In Progress'
                              THEN 1 END) AS r
    FROM events GROUP BY sys_id
)
SELECT a.sys_id, CAST(a.r AS BIGINT) AS audit_reopens, c.reopen_count AS export_reopens,
       a.r = c.reopen_count AS agrees
FROM a JOIN clean c USING (sys_id)
