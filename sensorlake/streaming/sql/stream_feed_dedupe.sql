SELECT DISTINCT
    sensor_id, zone_id, timestamp, temperature_f, humidity_pct, wind_speed_mph, pm25_ugm3, battery_pct,
    wildfire_risk
FROM (${silver_typing})
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
