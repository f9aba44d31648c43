-- uses: events
SELECT sys_id, arg_max(new_value, (changed_at, audit_id)) AS state, timezone('UTC', max(changed_at)) AS as_of,
       CAST(count(*) AS BIGINT) AS events
FROM events WHERE field_name = 'state'
GROUP BY sys_id
