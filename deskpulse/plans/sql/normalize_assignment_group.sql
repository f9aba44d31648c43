-- uses: clean
SELECT sys_id, assignment_group FROM clean
