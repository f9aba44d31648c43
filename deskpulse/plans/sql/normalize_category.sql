-- uses: clean
SELECT sys_id, category FROM clean
