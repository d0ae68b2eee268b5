WITH due AS (
    SELECT feed_id, run_date, CAST(run_date AS TIMESTAMPTZ) + INTERVAL 25 HOUR AS deadline
    FROM (
        SELECT feed_id, unnest((SELECT list(DISTINCT run_date) FROM bronze_files)) AS run_date
        FROM (SELECT feed_id FROM bronze_files UNION SELECT feed_id FROM sensors)
    )
)
SELECT
    feed_id, run_date,
    count(object_key) AS file_count,
    min(landed_at) AS first_landed_at,
    CASE
        WHEN file_count = 0 THEN 'missing'
        WHEN first_landed_at <= deadline THEN 'on_time'
        ELSE 'late'
    END AS status,
    CASE
        WHEN file_count > 0 THEN greatest(0, (epoch_us(first_landed_at) - epoch_us(deadline)) // 1000000)
    END AS seconds_late
FROM due
LEFT JOIN bronze_files USING (feed_id, run_date)
GROUP BY feed_id, run_date, deadline
