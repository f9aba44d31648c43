-- First copy of each exact non-blank key: the row with the smallest load_seq.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (PARTITION BY sys_id ORDER BY load_seq) AS rn
    FROM incident_export
    WHERE trim(coalesce(sys_id, ''), ' ') <> ''
)
WHERE rn = 1
