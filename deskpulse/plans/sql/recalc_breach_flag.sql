-- uses: clean
SELECT sys_id, sla_breached_recalc FROM clean
