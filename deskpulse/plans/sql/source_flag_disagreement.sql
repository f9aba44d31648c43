-- uses: clean
WITH f AS (
    SELECT sla_breached AS source_flag, sla_breached_recalc AS recalc_flag, count(*) AS n
    FROM clean WHERE state IN ('Resolved', 'Closed') GROUP BY 1, 2
)
SELECT source_flag, recalc_flag, CAST(n AS BIGINT) AS tickets, {{pct2:n, sum(n) OVER ()}} AS share_pct
FROM f
