WITH failures AS (
    SELECT
        *,
        [
            'sensor_id', 'zone_id', 'timestamp', 'temperature_f', 'humidity_pct', 'wind_speed_mph', 'pm25_ugm3',
            'battery_pct'
        ][if(check_no <= 10, check_no - 2, check_no - 7)] AS name
    FROM (${quality_gate})
    WHERE NOT passed
)
SELECT
    run_date, check_no,
    CAST(row_number() OVER (PARTITION BY run_date ORDER BY check_no) AS INT) AS issue_no,
    CAST(count(*) OVER (PARTITION BY run_date) AS INT) AS issue_count,
    CASE
        WHEN check_no = 1 THEN format('reading_count {} below minimum {}', observed, threshold)
        WHEN check_no = 2 THEN format('reading_count {} above maximum {}', observed, threshold)
        WHEN check_no <= 10 THEN format('null values in required column ''{}'': {} rows', name, observed)
        WHEN check_no <= 15
            THEN format(
                'out-of-range values in ''{}'': {} rows ({} < {}{})',
                name, observed, name,
                if(check_no = 11, -60, 0),
                coalesce(' OR ' || name || ' > ' || [160, 100, 200, NULL, 100][check_no - 10], '')
            )
        WHEN check_no = 16 THEN format('duplicate sensor_id + timestamp combinations: {}', observed)
        ELSE format('only {}/{} sensors reported data', observed, threshold)
    END AS message
FROM failures
