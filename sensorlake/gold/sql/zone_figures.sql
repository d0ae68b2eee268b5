-- The zone mart of the rows in $1.
SELECT
    run_date, zone_id, zone_name,
    CAST(timestamp AS DATE) AS date,
    count(*) AS reading_count,
    ${exact_mean(temperature_f)} AS avg_temp_f,
    ${decimal_rounding(max(temperature_f), 2)} AS max_temp_f,
    ${decimal_rounding(min(humidity_pct), 2)} AS min_humidity_pct,
    ${exact_mean(humidity_pct)} AS avg_humidity_pct,
    ${decimal_rounding(max(wind_speed_mph), 2)} AS max_wind_mph,
    ${exact_mean(wind_speed_mph)} AS avg_wind_mph,
    ${decimal_rounding(max(pm25_ugm3), 2)} AS max_pm25,
    ${exact_mean(pm25_ugm3)} AS avg_pm25,
    CAST(sum(CAST(wildfire_risk IN ('HIGH', 'CRITICAL') AS INT)) AS BIGINT) AS alert_count,
    ((2000 * alert_count + count(wildfire_risk)) // nullif(2 * count(wildfire_risk), 0)) / 10 AS alert_pct
FROM $1
GROUP BY 1, 2, 3, 4
