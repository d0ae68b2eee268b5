SELECT DISTINCT sensor_id, timestamp
FROM (${sensor_readings})
SEMI JOIN (${placed_sensors}) USING (sensor_id)
WHERE wildfire_risk IN ('HIGH', 'CRITICAL')
