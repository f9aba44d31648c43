-- uses: clean
SELECT sys_id, assigned_to, location, short_description FROM clean
