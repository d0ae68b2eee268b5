SELECT
    sensor_id,
    count(*) AS reading_count,
    max(timestamp) AS last_seen,
    first(
        battery_pct ORDER BY timestamp DESC,
        battery_pct
    ) FILTER (battery_pct BETWEEN 0 AND 100) AS battery_pct,
    first(wildfire_risk ORDER BY timestamp DESC, severity DESC) FILTER (severity > 0) AS wildfire_risk,
    max(timestamp) < max(max(timestamp)) OVER () - INTERVAL 24 HOUR AS silent
FROM (
    SELECT *, list_position(['LOW', 'MODERATE', 'HIGH', 'CRITICAL'], wildfire_risk) AS severity
    FROM (${sensor_readings})
)
GROUP BY sensor_id
