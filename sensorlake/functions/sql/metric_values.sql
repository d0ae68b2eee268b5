-- One row per reading and metric.
SELECT *, coalesce(isfinite(value) AND value BETWEEN low AND high, false) AS valid
FROM (
    SELECT
        run_date, sensor_id, zone_id, timestamp,
        unnest(['temperature_f', 'humidity_pct', 'wind_speed_mph', 'pm25_ugm3', 'battery_pct']) AS metric,
        unnest([temperature_f, humidity_pct, wind_speed_mph, pm25_ugm3, battery_pct]) AS value,
        unnest([-60, 0, 0, 0, 0]) AS low,
        unnest([160, 100, 200, CAST('inf' AS DOUBLE), 100]) AS high
    FROM readings
)
