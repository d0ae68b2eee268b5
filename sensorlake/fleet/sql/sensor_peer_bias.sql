WITH hourly AS (
    SELECT sensor_id, zone_id, date_trunc('hour', timestamp) AS hour_start, max(temperature_f) AS value
    FROM (${sensor_readings})
    WHERE zone_id IS NOT NULL AND temperature_f BETWEEN -60 AND 160
    GROUP BY ALL
),
compared AS (
    SELECT *, median(value) OVER peers AS zone_median
    FROM hourly
    WINDOW peers AS (PARTITION BY zone_id, hour_start)
    QUALIFY count(*) OVER peers >= 3
)
SELECT
    sensor_id, zone_id,
    CAST(date_trunc('week', hour_start) AS DATE) AS week_start,
    count(*) AS hour_count,
    avg(value) AS sensor_mean_f,
    avg(zone_median) AS zone_mean_f,
    abs(round(sensor_mean_f - zone_mean_f, 6)) > 5 AS suspect
FROM compared
GROUP BY sensor_id, zone_id, week_start
