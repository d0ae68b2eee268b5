WITH rated AS (SELECT DISTINCT sensor_id, timestamp, wildfire_risk FROM (${sensor_readings}))
SELECT
    c.sensor_id,
    c.timestamp AS critical_at,
    w.timestamp AS warning_at,
    (epoch_us(c.timestamp) - epoch_us(w.timestamp)) // 1000000 AS lead_seconds
FROM rated AS c
LEFT JOIN rated AS w
    ON w.sensor_id = c.sensor_id
    AND w.wildfire_risk = 'HIGH'
    AND w.timestamp < c.timestamp
    AND w.timestamp >= c.timestamp - INTERVAL 3 HOUR
WHERE c.wildfire_risk = 'CRITICAL'
