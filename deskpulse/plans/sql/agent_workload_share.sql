-- uses: clean
WITH a AS (
    SELECT assigned_to, count(*) AS n, count(CASE WHEN state IN ('Resolved', 'Closed') THEN 1 END) AS f
    FROM clean GROUP BY assigned_to
)
SELECT assigned_to, CAST(n AS BIGINT) AS tickets, CAST(f AS BIGINT) AS finished,
       {{pct2:n, sum(n) OVER ()}} AS share_pct, CAST(rank() OVER (ORDER BY n DESC) AS BIGINT) AS load_rank
FROM a
