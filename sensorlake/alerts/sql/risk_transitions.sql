WITH points AS (
    SELECT
        zone_id, sensor_id, timestamp,
        arg_max(wildfire_risk, list_position(['LOW', 'MODERATE', 'HIGH', 'CRITICAL'], wildfire_risk)) AS to_risk
    FROM (${sensor_readings})
    WHERE zone_id IS NOT NULL AND wildfire_risk IN ('LOW', 'MODERATE', 'HIGH', 'CRITICAL')
    GROUP BY ALL
),
steps AS (
    SELECT zone_id, lag(to_risk) OVER by_time AS from_risk, to_risk
    FROM points
    WINDOW by_time AS (PARTITION BY zone_id, sensor_id ORDER BY timestamp)
    QUALIFY lag(timestamp) OVER by_time >= timestamp - INTERVAL 2 HOUR
)
SELECT
    zone_id, from_risk, to_risk,
    count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY zone_id, from_risk) AS probability
FROM steps
GROUP BY zone_id, from_risk, to_risk
