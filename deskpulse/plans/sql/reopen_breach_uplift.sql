-- uses: clean
WITH a AS (
    SELECT assignment_group,
           count(CASE WHEN reopen_count <> 0 THEN 1 END) AS ro,
           count(CASE WHEN reopen_count <> 0 AND sla_breached_recalc = 'Yes' THEN 1 END) AS rob,
           count(CASE WHEN reopen_count = 0 THEN 1 END) AS nr,
           count(CASE WHEN reopen_count = 0 AND sla_breached_recalc = 'Yes' THEN 1 END) AS nrb
    FROM clean WHERE state IN ('Resolved', 'Closed') GROUP BY assignment_group
),
r AS (SELECT *, {{pct1:rob, ro}} AS rr, {{pct1:nrb, nr}} AS nn FROM a)
SELECT assignment_group, CAST(ro AS BIGINT) AS reopened, CAST(rob AS BIGINT) AS reopened_breached,
       CAST(nr AS BIGINT) AS never_reopened, CAST(nrb AS BIGINT) AS never_reopened_breached,
       rr AS reopened_rate_pct, nn AS never_reopened_rate_pct, round(rr - nn, 1) AS uplift_pct
FROM r
ORDER BY uplift_pct DESC NULLS LAST, assignment_group
