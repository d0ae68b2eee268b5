SELECT
    grain,
    CAST(date_trunc(grain, date) AS DATE) AS period_start,
    zone_id,
    count(*) AS reading_count,
    count(DISTINCT sensor_id) AS sensor_count,
    avg(temperature) AS avg_temp_f,
    max(temperature) AS max_temp_f,
    count(*) FILTER (alert) AS alert_count,
    count(DISTINCT date) FILTER (alert) AS alert_days
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM (${zone_readings}))
GROUP BY grain, period_start, ROLLUP (zone_id)
