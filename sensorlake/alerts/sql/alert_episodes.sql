WITH points AS (
    SELECT
        sensor_id, timestamp,
        bool_or(wildfire_risk IN ('HIGH', 'CRITICAL')) AS alerting,
        bool_or(wildfire_risk = 'CRITICAL') AS critical
    FROM (${sensor_readings})
    WHERE wildfire_risk IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT
        *,
        (
            lag(alerting) OVER by_time AND lag(timestamp) OVER by_time >= timestamp - INTERVAL 2 HOUR
        ) IS NOT TRUE AS opens,
        CASE
            WHEN lead(timestamp) OVER by_time IS NULL THEN 'open'
            WHEN lead(timestamp) OVER by_time <= timestamp + INTERVAL 2 HOUR THEN 'cleared'
            ELSE 'signal_lost'
        END AS sequel
    FROM points
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY timestamp)
)
SELECT
    sensor_id,
    min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    count(*) AS instant_count,
    count(*) FILTER (critical) AS critical_count,
    arg_max(sequel, timestamp) AS ending
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS episode
    FROM marked
    WHERE alerting
)
GROUP BY sensor_id, episode
