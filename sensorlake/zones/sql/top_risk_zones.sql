WITH zones AS (
    SELECT
        date, zone_id,
        count(alert) AS rated_count,
        count(*) FILTER (alert) AS alert_count,
        count(*) FILTER (wildfire_risk = 'CRITICAL') AS critical_count
    FROM (${zone_readings})
    GROUP BY ALL
    HAVING alert_count > 0
)
SELECT
    date,
    CAST(
        row_number() OVER (
            PARTITION BY date ORDER BY alert_count / rated_count DESC,
            critical_count DESC,
            zone_id
        ) AS INT
    ) AS place,
    * EXCLUDE (date),
    alert_count / rated_count AS alert_share
FROM zones
QUALIFY place <= 10
