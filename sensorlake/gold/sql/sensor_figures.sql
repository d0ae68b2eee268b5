-- The sensor mart of the rows in $1.
SELECT * REPLACE (${decimal_rounding(latitude, 6)} AS latitude, ${decimal_rounding(longitude, 6)} AS longitude)
FROM (
    SELECT
        run_date, sensor_id, zone_id,
        CAST(timestamp AS DATE) AS date,
        count(*) AS reading_count,
        ${exact_mean(temperature_f)} AS avg_temp_f,
        ${decimal_rounding(max(temperature_f), 2)} AS max_temp_f,
        ${decimal_rounding(min(humidity_pct), 2)} AS min_humidity_pct,
        ${decimal_rounding(max(pm25_ugm3), 2)} AS max_pm25,
        ${decimal_rounding(min(battery_pct), 1)} AS min_battery_pct,
        CAST(sum(CAST(wildfire_risk IN ('HIGH', 'CRITICAL') AS INT)) AS BIGINT) AS alert_count,
        coalesce(min(latitude) FILTER (has_fix), min(latitude)) AS latitude,
        coalesce(min(longitude) FILTER (has_fix), min(longitude)) AS longitude
    FROM (SELECT *, (latitude = 0 AND longitude = 0) IS NOT TRUE AS has_fix FROM $1)
    GROUP BY 1, 2, 3, 4
)
