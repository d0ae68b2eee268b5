-- The readings with a zone and a time, with their valid temperature and humidity.
SELECT
    *,
    CAST(timestamp AS DATE) AS date,
    wildfire_risk IN ('HIGH', 'CRITICAL') AS alert,
    if(temperature_f BETWEEN -60 AND 160, temperature_f, NULL) AS temperature,
    if(humidity_pct BETWEEN 0 AND 100, humidity_pct, NULL) AS humidity
FROM readings
WHERE zone_id IS NOT NULL AND timestamp IS NOT NULL
