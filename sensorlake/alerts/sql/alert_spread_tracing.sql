WITH RECURSIVE onsets AS (
    SELECT sensor_id, timestamp AS onset_at
    FROM (${placed_alerts})
    QUALIFY (
        lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) >= timestamp - INTERVAL 24 HOUR
    ) IS NOT TRUE
),
links AS (
    SELECT a.sensor_id AS from_id, a.onset_at AS from_at, b.*
    FROM onsets AS a
    JOIN (${neighbouring_sensors}) USING (sensor_id)
    JOIN onsets AS b
        ON b.sensor_id = neighbour_id
        AND b.onset_at > a.onset_at
        AND b.onset_at <= a.onset_at + INTERVAL 3 HOUR
),
chains AS (
    SELECT *, sensor_id AS origin_sensor_id, onset_at AS origin_at, 0 AS hops
    FROM onsets
    ANTI JOIN links USING (sensor_id, onset_at)
    UNION
    SELECT l.sensor_id, l.onset_at, origin_sensor_id, origin_at, hops + 1
    FROM chains AS c
    JOIN links AS l ON from_id = c.sensor_id AND from_at = c.onset_at
)
SELECT *
FROM chains
QUALIFY row_number() OVER (PARTITION BY sensor_id, onset_at ORDER BY origin_at, origin_sensor_id, hops) = 1
