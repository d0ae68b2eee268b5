-- The rows of table $1 that break no row-level check.
SELECT *
FROM (SELECT * FROM $1 QUALIFY count(*) OVER (PARTITION BY run_date, sensor_id, timestamp) = 1)
WHERE sensor_id IS NOT NULL
    AND zone_id IS NOT NULL
    AND timestamp IS NOT NULL
    AND temperature_f BETWEEN -60 AND 160
    AND humidity_pct BETWEEN 0 AND 100
    AND wind_speed_mph BETWEEN 0 AND 200
    AND pm25_ugm3 >= 0
    AND battery_pct BETWEEN 0 AND 100
