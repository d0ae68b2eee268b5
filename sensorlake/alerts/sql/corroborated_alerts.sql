WITH alerts AS (${placed_alerts})
SELECT
    a.sensor_id, a.timestamp,
    count(DISTINCT w.sensor_id) AS witness_count,
    min(w.timestamp) AS first_witness_at
FROM alerts AS a
LEFT JOIN (${neighbouring_sensors}) USING (sensor_id)
LEFT JOIN alerts AS w
    ON w.sensor_id = neighbour_id
    AND w.timestamp BETWEEN a.timestamp - INTERVAL 1 HOUR AND a.timestamp + INTERVAL 1 HOUR
GROUP BY ALL
