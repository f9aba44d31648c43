-- uses: clean
SELECT sys_id, opened_at FROM clean
