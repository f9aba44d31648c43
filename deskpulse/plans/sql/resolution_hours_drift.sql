-- uses: clean
WITH d AS (
    SELECT assignment_group, count(*) AS c,
           count(CASE WHEN abs(resolution_time_hrs - calc_resolution_hrs) > 0.5 THEN 1 END) AS dr
    FROM clean
    WHERE state IN ('Resolved', 'Closed') AND resolution_time_hrs IS NOT NULL AND calc_resolution_hrs IS NOT NULL
      AND opened_at IS NOT NULL AND resolved_at IS NOT NULL
    GROUP BY assignment_group
)
SELECT assignment_group, CAST(c AS BIGINT) AS compared, CAST(dr AS BIGINT) AS drifted, {{pct1:dr, c}} AS drift_pct
FROM d
ORDER BY drift_pct DESC, assignment_group
