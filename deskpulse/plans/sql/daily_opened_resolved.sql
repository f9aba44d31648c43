-- uses: clean
WITH o AS (
    SELECT CAST({{ts:opened_at}} AS DATE) AS day, 1 AS op, 0 AS rs FROM clean
    UNION ALL
    SELECT CAST({{ts:resolved_at}} AS DATE) AS day, 0 AS op, 1 AS rs FROM clean
),
d AS (SELECT day, sum(op) AS opened, sum(rs) AS resolved FROM o WHERE day IS NOT NULL GROUP BY day)
SELECT day, CAST(opened AS BIGINT) AS opened, CAST(resolved AS BIGINT) AS resolved,
       CAST(sum(opened - resolved) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_backlog
FROM d
ORDER BY day
