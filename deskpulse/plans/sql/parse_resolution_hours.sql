-- uses: clean
SELECT sys_id, resolution_time_hrs FROM clean
