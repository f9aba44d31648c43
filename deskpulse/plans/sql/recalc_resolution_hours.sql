-- uses: clean
SELECT sys_id, calc_resolution_hrs FROM clean
