WITH RECURSIVE alerting AS (
    SELECT DISTINCT CAST(timestamp AS DATE) AS date, sensor_id
    FROM (${placed_alerts})
),
neighbours AS (${neighbouring_sensors}),
reached AS (
    SELECT date, sensor_id, sensor_id AS source
    FROM alerting
    UNION
    SELECT r.date, a.sensor_id, r.source
    FROM reached AS r
    JOIN neighbours USING (sensor_id)
    JOIN alerting AS a ON a.date = r.date AND a.sensor_id = neighbour_id
)
SELECT
    date, sensor_id, cluster_id,
    count(*) OVER members AS cluster_size,
    count(DISTINCT zone_id) OVER members AS zone_count
FROM (SELECT date, sensor_id, min(source) AS cluster_id FROM reached GROUP BY ALL)
JOIN sensors USING (sensor_id)
WINDOW members AS (PARTITION BY date, cluster_id)
