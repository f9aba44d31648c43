-- uses: clean
SELECT sys_id, priority FROM clean
