SELECT zone_id, CAST(timestamp AS DATE) AS date, metric, value AS peak_value, timestamp AS peak_at, sensor_id
FROM (${metric_values})
WHERE valid
    AND metric != 'battery_pct'
    AND sensor_id IS NOT NULL
    AND zone_id IS NOT NULL
    AND timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY zone_id,
    date,
    metric ORDER BY if(metric = 'humidity_pct', value, -value),
    timestamp, sensor_id
) = 1
