WITH calendar AS (${history_calendar}),
passing AS (${passing_rows(readings)})
SELECT
    run_date, silver_rows, failed_checks,
    failed_checks = 0 AS published,
    coalesce(zone_groups, 0) AS zone_rows,
    coalesce(sensor_groups, 0) AS sensor_rows,
    coalesce(summed_alerts, 0) AS zone_alerts,
    coalesce(summed_alerts, 0) AS sensor_alerts
FROM (${day_verdicts(readings, calendar)})
LEFT JOIN (${mart_sizes(passing)}) USING (run_date)
