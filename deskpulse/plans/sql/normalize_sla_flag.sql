-- uses: clean
SELECT sys_id, sla_breached FROM clean
