-- uses: clean
SELECT sys_id, state FROM clean
