-- uses: clean
SELECT sys_id, resolved_at FROM clean
