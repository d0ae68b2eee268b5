-- The 17 checks on the rows of $1, for the days in $2.
WITH measured AS (
    SELECT run_date, count(*) AS row_count, count(DISTINCT sensor_id) AS sensor_count, ${defect_counts}
    FROM $1
    GROUP BY run_date
),
repeated AS (
    SELECT run_date, count(*) AS duplicate_keys
    FROM (SELECT run_date FROM $1 GROUP BY run_date, sensor_id, timestamp HAVING count(*) > 1)
    GROUP BY run_date
),
checks AS (
    SELECT
        run_date,
        (SELECT count(*) FROM sensors) AS n,
        CAST(unnest(range(1, 18)) AS INT) AS check_no,
        unnest(
            [
                row_count, row_count, null_sensor_id, null_zone_id, null_timestamp, null_temperature_f,
                null_humidity_pct, null_wind_speed_mph, null_pm25_ugm3, null_battery_pct, bad_temperature_f,
                bad_humidity_pct, bad_wind_speed_mph, bad_pm25_ugm3, bad_battery_pct, duplicate_keys,
                sensor_count
            ]
        ) AS seen
    FROM $2
    LEFT JOIN measured USING (run_date)
    LEFT JOIN repeated USING (run_date)
)
SELECT
    run_date, check_no,
    coalesce(seen, 0) AS observed,
    CASE check_no
        WHEN 1 THEN 24 * n * 8 // 10
        WHEN 2 THEN 24 * n * 12 // 10
        WHEN 17 THEN n
        ELSE 0
    END AS threshold,
    if(check_no IN (1, 17), observed >= threshold, observed <= threshold) AS passed
FROM checks
