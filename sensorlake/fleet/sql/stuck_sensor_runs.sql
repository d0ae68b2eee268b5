SELECT
    sensor_id,
    min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    count(*) AS point_count,
    temperature_f
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp) - row_number() OVER (
            PARTITION BY sensor_id,
            temperature_f ORDER BY timestamp
        ) AS run
    FROM (${temperature_points})
)
GROUP BY sensor_id, temperature_f, run
HAVING count(*) >= 6
