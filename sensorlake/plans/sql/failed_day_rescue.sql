WITH calendar AS (${history_calendar}),
failing AS (SELECT * FROM (${day_verdicts(readings, calendar)}) WHERE failed_checks > 0),
failing_days AS (SELECT run_date FROM failing),
accepted AS (${acceptable_rows(readings)}),
retried AS (${day_verdicts(accepted, failing_days)}),
zone_sizes AS (
    SELECT run_date, count(*) AS zones
    FROM (${zone_figures(accepted)})
    GROUP BY run_date
),
sensor_sizes AS (
    SELECT run_date, count(*) AS units
    FROM (${sensor_figures(accepted)})
    GROUP BY run_date
)
SELECT
    run_date, failing.silver_rows, failing.failed_checks,
    retried.silver_rows AS accepted_rows,
    retried.failed_checks AS still_failing,
    still_failing = 0 AS rescued,
    coalesce(if(rescued, zones, 0), 0) AS zone_rows,
    coalesce(if(rescued, units, 0), 0) AS sensor_rows
FROM failing
JOIN retried USING (run_date)
LEFT JOIN zone_sizes USING (run_date)
LEFT JOIN sensor_sizes USING (run_date)
