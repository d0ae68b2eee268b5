SELECT *
FROM readings
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
