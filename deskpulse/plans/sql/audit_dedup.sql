SELECT audit_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (sys_id, field_name, old_value, new_value, changed_at, changed_by, received_at)) = 1 AS identical,
       timezone('UTC', min(received_at)) AS first_received_at
FROM incident_audit
GROUP BY audit_id
HAVING count(*) > 1
