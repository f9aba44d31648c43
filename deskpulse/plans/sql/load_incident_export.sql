-- The staged export: every row and column exactly as given.
SELECT sys_id, number, opened_at, resolved_at, priority, state, category, subcategory, assigned_to, assignment_group,
       opened_by, location, impact, urgency, resolution_time_hrs, sla_breached, short_description, reopen_count,
       close_notes, source_file, load_seq
FROM incident_export
