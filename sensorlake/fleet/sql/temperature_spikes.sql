WITH framed AS (
    SELECT *, lag(temperature_f) OVER by_time AS previous_f, lead(temperature_f) OVER by_time AS next_f
    FROM (${temperature_points})
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY timestamp)
    QUALIFY lag(timestamp) OVER by_time >= timestamp - INTERVAL 2 HOUR
        AND lead(timestamp) OVER by_time <= timestamp + INTERVAL 2 HOUR
)
SELECT
    *,
    CASE
        WHEN round(temperature_f - greatest(previous_f, next_f), 2) > 15 THEN 'up'
        WHEN round(least(previous_f, next_f) - temperature_f, 2) > 15 THEN 'down'
    END AS direction
FROM framed
WHERE direction IS NOT NULL
