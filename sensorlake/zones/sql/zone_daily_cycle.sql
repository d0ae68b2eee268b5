SELECT
    zone_id,
    CAST(hour(timestamp) AS INT) AS utc_hour,
    count(*) AS reading_count,
    avg(temperature) AS avg_temp_f,
    median(temperature) AS median_temp_f,
    stddev_samp(temperature) AS stddev_temp_f,
    avg(humidity) AS avg_humidity_pct,
    100 * avg(CAST(alert AS INT)) AS alert_pct
FROM (${zone_readings})
GROUP BY ALL
