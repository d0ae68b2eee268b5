WITH observed AS (
    SELECT
        sensor_id,
        date_trunc('hour', timestamp) AS hour_start,
        count(*) AS reading_count,
        avg(temperature_f) AS temperature_f
    FROM (${sensor_readings})
    WHERE temperature_f BETWEEN -60 AND 160
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        date_diff('hour', hour_start, lead(hour_start) OVER by_hour) AS width,
        lead(temperature_f) OVER by_hour AS later_f
    FROM observed
    WINDOW by_hour AS (PARTITION BY sensor_id ORDER BY hour_start)
)
SELECT *, false AS filled
FROM observed
UNION ALL
SELECT
    sensor_id,
    hour_start + to_hours(step),
    0,
    (temperature_f * (width - step) + later_f * step) / width,
    true
FROM (SELECT *, unnest(range(1, width)) AS step FROM gaps WHERE width <= 7)
