-- uses: clean
SELECT sys_id, reopen_count FROM clean
