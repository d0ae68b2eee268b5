SELECT
    run_date, sensor_id, timestamp,
    count(*) AS copies,
    count(
        DISTINCT (temperature_f, humidity_pct, wind_speed_mph, pm25_ugm3, battery_pct, wildfire_risk)
    ) AS variants,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM readings
GROUP BY run_date, sensor_id, timestamp
HAVING count(*) > 1
