-- uses: clean
SELECT sys_id, sla_target_hrs FROM clean
