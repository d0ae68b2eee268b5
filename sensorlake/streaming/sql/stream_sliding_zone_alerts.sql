SELECT
    zone_id, window_start,
    count(*) AS reading_count,
    count(*) FILTER (alert) AS alert_count,
    max(temperature) AS max_temp_f,
    min(humidity) AS min_humidity_pct
FROM (
    SELECT *, date_trunc('hour', timestamp) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM (${zone_readings})
)
GROUP BY zone_id, window_start
HAVING alert_count > 0
