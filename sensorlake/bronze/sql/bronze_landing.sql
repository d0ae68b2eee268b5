SELECT
    feed_id, run_date,
    feed_id || strftime(run_date, '/bronze/%Y/%m/%d/readings_%Y%m%d_000000.json') AS object_key,
    count(DISTINCT sensor_id) AS sensor_count,
    count(*) AS reading_count,
    run_date || 'T00:00:00+00:00' AS window_start,
    (run_date + 1) || 'T00:00:00+00:00' AS window_end,
    3600 AS interval_seconds,
    count(*) AS stored_readings
FROM feed_readings
GROUP BY feed_id, run_date
