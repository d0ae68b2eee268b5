WITH missed AS (
    SELECT run_date, count(DISTINCT feed_id) AS feed_count
    FROM bronze_files
    ANTI JOIN readings USING (run_date)
    GROUP BY ALL
),
silver AS (${silver_transform}),
passing AS (${passing_rows(silver)})
SELECT
    run_date, feed_count, silver_rows, failed_checks,
    coalesce(zone_groups, 0) AS zone_rows,
    coalesce(sensor_groups, 0) AS sensor_rows
FROM missed
JOIN (${day_verdicts(silver, missed)}) USING (run_date)
LEFT JOIN (${mart_sizes(passing)}) USING (run_date)
