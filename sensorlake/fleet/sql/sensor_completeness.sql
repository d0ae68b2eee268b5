WITH expected AS (
    SELECT sensor_id, feed_id, unnest((SELECT list(run_date) FROM (${history_calendar}))) AS date
    FROM sensors
),
reported AS (
    SELECT
        sensor_id,
        CAST(timestamp AS DATE) AS date,
        hour(timestamp) AS clock_hour,
        isfinite(temperature_f)
            AND isfinite(humidity_pct)
            AND isfinite(wind_speed_mph)
            AND isfinite(pm25_ugm3)
            AND isfinite(battery_pct) AS whole
    FROM readings
)
SELECT
    sensor_id, date, feed_id,
    count(clock_hour) AS reading_count,
    CAST(count(DISTINCT clock_hour) AS INT) AS hours_reported,
    CAST(count(DISTINCT clock_hour) FILTER (whole) AS INT) AS hours_complete,
    100 * hours_complete / 24 AS completeness_pct
FROM expected
LEFT JOIN reported USING (sensor_id, date)
GROUP BY sensor_id, date, feed_id
