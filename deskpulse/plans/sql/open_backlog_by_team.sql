-- uses: clean
SELECT assignment_group, state, CAST(count(*) AS BIGINT) AS open_tickets,
       strftime(min({{ts:opened_at}}), '%Y-%m-%d %H:%M:%S') AS oldest_opened_at
FROM clean
WHERE state NOT IN ('Resolved', 'Closed')
GROUP BY assignment_group, state
ORDER BY open_tickets DESC, assignment_group, state
