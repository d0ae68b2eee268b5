WITH marked AS (
    SELECT
        *,
        (
            lag(timestamp) OVER (PARTITION BY zone_id ORDER BY timestamp) >= timestamp - INTERVAL 2 HOUR
        ) IS NOT TRUE AS opens
    FROM (${zone_readings})
    WHERE alert
)
SELECT
    zone_id,
    min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    count(*) AS alert_count,
    count(*) FILTER (wildfire_risk = 'CRITICAL') AS critical_count,
    count(DISTINCT sensor_id) AS sensor_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY zone_id ORDER BY timestamp) AS incident FROM marked)
GROUP BY zone_id, incident
