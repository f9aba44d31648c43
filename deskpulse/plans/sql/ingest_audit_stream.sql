-- uses: events
SELECT audit_id, sys_id, field_name, old_value, new_value, timezone('UTC', changed_at) AS changed_at, changed_by,
       timezone('UTC', received_at) AS received_at
FROM events
