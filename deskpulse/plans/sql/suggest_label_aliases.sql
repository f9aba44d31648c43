WITH given AS (
    SELECT sys_id, priority, category, assignment_group FROM incident_export
    UNION ALL SELECT sys_id, priority, category, assignment_group FROM incident_delta
),
seen AS (
    SELECT 'priority' AS field_name, sys_id, upper(trim(priority, ' ')) AS spelling FROM given
    UNION ALL SELECT 'category', sys_id, lower(trim(category, ' ')) FROM given
    UNION ALL SELECT 'assignment_group', sys_id, lower(trim(assignment_group, ' ')) FROM given
),
labelled AS (
    SELECT s.*, (SELECT min_by(a.label, a.alias_id) FROM label_alias a
                 WHERE a.field_name = s.field_name AND lower(trim(a.spelling, ' ')) = lower(s.spelling)) AS label
    FROM seen s WHERE trim(coalesce(sys_id, ''), ' ') <> '' AND spelling <> ''
),
votes AS (
    SELECT u.field_name, u.spelling, k.label, count(DISTINCT u.sys_id) AS support
    FROM labelled u JOIN labelled k ON k.field_name = u.field_name AND k.sys_id = u.sys_id AND k.label IS NOT NULL
    WHERE u.label IS NULL GROUP BY ALL
)
SELECT u.field_name, u.spelling, count(*) AS rows, count(DISTINCT u.sys_id) AS tickets,
       (SELECT v.label FROM votes v WHERE v.field_name = u.field_name AND v.spelling = u.spelling
        ORDER BY v.support DESC, v.label LIMIT 1) AS suggested_label,
       coalesce((SELECT max(v.support) FROM votes v WHERE v.field_name = u.field_name AND v.spelling = u.spelling), 0) AS support
FROM labelled u WHERE u.label IS NULL
GROUP BY u.field_name, u.spelling
