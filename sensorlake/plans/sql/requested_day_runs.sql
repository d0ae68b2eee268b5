WITH requests AS (
    SELECT
        request_id, job,
        CASE
            WHEN job IN ('transform', 'quality_check', 'zone_mart', 'sensor_mart')
                AND ${instant_of_text(execution_date)} IS NOT NULL
                THEN ${date_of_text(execution_date)}
        END AS run_date
    FROM run_requests
),
asked AS (SELECT DISTINCT run_date FROM requests WHERE run_date IS NOT NULL),
results AS (
    SELECT 'transform' AS job, run_date, count(*) AS amount
    FROM (${silver_transform})
    GROUP BY run_date
    UNION ALL
    SELECT 'quality_check', run_date, failed_checks
    FROM (${day_verdicts(readings, asked)})
    UNION ALL
    SELECT 'zone_mart', run_date, zone_groups
    FROM (${mart_sizes(readings)})
    UNION ALL
    SELECT 'sensor_mart', run_date, sensor_groups
    FROM (${mart_sizes(readings)})
)
SELECT
    request_id,
    CASE
        WHEN run_date IS NULL THEN 'rejected'
        WHEN job = 'quality_check' AND amount > 0 THEN 'failed'
        ELSE 'done'
    END AS status,
    run_date,
    if(run_date IS NULL, NULL, coalesce(amount, 0)) AS result_count,
    CASE job
        WHEN 'transform' THEN 'silver'
        WHEN 'zone_mart' THEN 'gold/wildfire_risk'
        WHEN 'sensor_mart' THEN 'gold/sensor_ops'
    END || strftime(run_date, '/year=%Y/month=%m/day=%d') AS output_path
FROM requests
LEFT JOIN results USING (job, run_date)
