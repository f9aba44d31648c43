-- uses: clean
WITH p AS (SELECT priority AS p, arg_min(target_hrs, policy_id) AS t FROM sla_policy GROUP BY priority),
f AS (
    SELECT c.priority, CAST(coalesce(p.t, 24) AS BIGINT) AS tgt, c.sla_breached_recalc,
           CASE WHEN c.opened_at IS NOT NULL AND c.resolved_at IS NOT NULL
                THEN CASE WHEN epoch_ms({{ts:c.resolved_at}}) - epoch_ms({{ts:c.opened_at}}) > coalesce(p.t, 24) * 3600000
                          THEN 'Yes' ELSE 'No' END
                ELSE c.sla_breached_recalc END AS flag
    FROM clean c LEFT JOIN p ON p.p = c.priority
    WHERE c.state IN ('Resolved', 'Closed')
),
g AS (
    SELECT priority, tgt, count(*) AS n, count(CASE WHEN flag = 'Yes' THEN 1 END) AS b,
           count(CASE WHEN sla_breached_recalc = 'Yes' THEN 1 END) AS bn
    FROM f GROUP BY priority, tgt
)
SELECT priority, tgt AS policy_target_hrs, CAST(n AS BIGINT) AS total, CAST(b AS BIGINT) AS breached,
       CAST(bn AS BIGINT) AS breached_now, {{pct1:b, n}} AS breach_rate_pct
FROM g
ORDER BY breach_rate_pct DESC, priority
