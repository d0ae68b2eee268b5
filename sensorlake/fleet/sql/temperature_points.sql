SELECT sensor_id, timestamp, max(temperature_f) AS temperature_f
FROM (${sensor_readings})
WHERE temperature_f BETWEEN -60 AND 160
GROUP BY ALL
