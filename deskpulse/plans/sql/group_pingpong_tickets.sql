-- uses: events
WITH t AS (
    SELECT sys_id, old_value, new_value, changed_at, audit_id,
           row_number() OVER (PARTITION BY sys_id ORDER BY changed_at, audit_id) AS pos
    FROM events WHERE field_name = 'assignment_group'
),
b AS (
    SELECT t.sys_id, t.pos,
           EXISTS (SELECT 1 FROM t e WHERE e.sys_id = t.sys_id AND e.pos < t.pos AND e.old_value = t.new_value) AS bounce
    FROM t
)
SELECT sys_id, CAST(count(*) AS BIGINT) AS hops, CAST(count(CASE WHEN bounce THEN 1 END) AS BIGINT) AS bounces
FROM b GROUP BY sys_id HAVING count(CASE WHEN bounce THEN 1 END) > 0
