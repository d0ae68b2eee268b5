WITH sides AS (
    SELECT *, false AS is_new
    FROM readings
    SEMI JOIN bronze_files USING (run_date)
    UNION ALL BY NAME
    SELECT *, true AS is_new
    FROM (${silver_transform})
)
SELECT
    run_date, zone_id,
    count(*) FILTER (NOT is_new) AS old_readings,
    count(*) FILTER (is_new) AS new_readings,
    count(*) FILTER (NOT is_new AND wildfire_risk IN ('HIGH', 'CRITICAL')) AS old_alerts,
    count(*) FILTER (is_new AND is_alert) AS new_alerts,
    max(temperature_f) FILTER (NOT is_new AND isfinite(temperature_f)) AS old_max_temp_f,
    max(temperature_f) FILTER (is_new AND isfinite(temperature_f)) AS new_max_temp_f,
    CASE
        WHEN old_readings = 0 THEN 'added'
        WHEN new_readings = 0 THEN 'removed'
        WHEN (
            old_readings, old_alerts, old_max_temp_f
        ) IS NOT DISTINCT FROM (new_readings, new_alerts, new_max_temp_f)
            THEN 'same'
        ELSE 'changed'
    END AS change
FROM sides
GROUP BY run_date, zone_id
