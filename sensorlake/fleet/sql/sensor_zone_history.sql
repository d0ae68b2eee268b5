WITH points AS (
    SELECT sensor_id, timestamp, min(zone_id) AS zone_id
    FROM (${sensor_readings})
    WHERE zone_id IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT *, zone_id IS DISTINCT FROM lag(zone_id) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS moved
    FROM points
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (moved) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS INT) AS version
    FROM moves
)
SELECT
    sensor_id, version, zone_id,
    min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY sensor_id ORDER BY version) AS valid_to,
    count(*) AS instant_count
FROM numbered
GROUP BY sensor_id, version, zone_id
