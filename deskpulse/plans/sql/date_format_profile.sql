SELECT
    CASE
        WHEN opened_at LIKE '____-__-__ __:__:__' THEN 'YYYY-MM-DD HH:MM:SS'
        WHEN opened_at LIKE '__/__/____ __:__' THEN 'DD/MM/YYYY HH:MM'
        WHEN opened_at LIKE '____/__ /__' THEN 'YYYY/MM/DD'
        ELSE 'OTHER / UNKNOWN'
    END AS date_format,
    CAST(count(*) AS BIGINT) AS count
FROM incident_export
GROUP BY 1
ORDER BY count DESC, date_format ASC
