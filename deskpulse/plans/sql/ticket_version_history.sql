-- uses: versions
WITH v AS (
    SELECT sys_id, has_time, t, batch_no, load_seq,
        CASE lower(trim(coalesce(state, ''), ' '))
            WHEN 'resolved' THEN 'Resolved' WHEN 'closed' THEN 'Closed' WHEN 'in progress' THEN 'In Progress'
            WHEN 'new' THEN 'New' WHEN 'on hold' THEN 'On Hold' ELSE 'Unknown' END AS state
    FROM versions
),
o AS (
    SELECT *, lag(state) OVER (PARTITION BY sys_id ORDER BY has_time, t, batch_no, load_seq DESC) AS prev
    FROM v
),
k AS (SELECT * FROM o WHERE prev IS NULL OR prev <> state)
SELECT sys_id,
       CAST(row_number() OVER (PARTITION BY sys_id ORDER BY has_time, t, batch_no, load_seq DESC) AS BIGINT) AS version,
       state, batch_no AS valid_from_batch,
       row_number() OVER (PARTITION BY sys_id ORDER BY has_time DESC, t DESC, batch_no DESC, load_seq ASC) = 1
           AS is_current
FROM k
