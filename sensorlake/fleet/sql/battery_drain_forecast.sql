WITH points AS (
    SELECT sensor_id, timestamp, min(battery_pct) AS charge
    FROM (${sensor_readings})
    WHERE battery_pct BETWEEN 0 AND 100
    GROUP BY ALL
),
rises AS (
    SELECT *, charge - lag(charge) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS rise
    FROM points
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (round(rise, 1) > 20) OVER (
            PARTITION BY sensor_id ORDER BY timestamp
        ) AS recharge_count,
        (epoch_us(timestamp) - epoch_us(max(timestamp) OVER (PARTITION BY sensor_id))) / 86400e6 AS elapsed
    FROM rises
)
SELECT
    sensor_id, recharge_count,
    min(timestamp) AS cycle_start,
    count(*) AS point_count,
    arg_max(charge, timestamp) AS last_battery_pct,
    if(point_count >= 12, -regr_slope(charge, elapsed), NULL) AS drain_per_day,
    if(drain_per_day > 0.01, last_battery_pct / drain_per_day, NULL) AS days_left
FROM numbered
GROUP BY sensor_id, recharge_count
QUALIFY recharge_count = max(recharge_count) OVER (PARTITION BY sensor_id)
