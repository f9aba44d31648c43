SELECT load_seq, sys_id FROM incident_export WHERE trim(coalesce(sys_id, ''), ' ') <> ''
