SELECT *
FROM readings
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id,
    timestamp ORDER BY ingested_at DESC,
    zone_id DESC,
    zone_name DESC,
    temperature_f DESC,
    humidity_pct DESC,
    wind_speed_mph DESC,
    pm25_ugm3 DESC,
    battery_pct DESC,
    latitude DESC,
    longitude DESC,
    wildfire_risk DESC,
    run_date DESC
) = 1
