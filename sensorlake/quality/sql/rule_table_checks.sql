WITH rule_days AS (
    SELECT
        *,
        metric IN ('temperature_f', 'humidity_pct', 'wind_speed_mph', 'pm25_ugm3', 'battery_pct') AS known,
        unnest((SELECT list(DISTINCT run_date) FROM readings)) AS run_date
    FROM quality_rules
)
SELECT
    rule_id, r.run_date,
    if(known, count(value), NULL) AS checked,
    if(known, count(*) FILTER (value < min_value OR value > max_value), NULL) AS violations,
    CASE WHEN NOT known THEN 'invalid_rule' WHEN violations > 0 THEN 'failed' ELSE 'passed' END AS status
FROM rule_days AS r
LEFT JOIN (${metric_values}) AS v
    ON v.run_date = r.run_date
    AND v.metric = r.metric
    AND (r.zone_id IS NULL OR r.zone_id = v.zone_id)
GROUP BY rule_id, r.run_date, known
