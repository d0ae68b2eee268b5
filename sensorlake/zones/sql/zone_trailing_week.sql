WITH days AS (
    SELECT
        zone_id, date,
        count(*) FILTER (alert) AS alerts,
        count(alert) AS rated,
        sum(humidity) AS humidity_sum,
        count(humidity) AS humidity_count
    FROM (${zone_readings})
    GROUP BY ALL
),
streaks AS (
    SELECT zone_id, date, row_number() OVER (PARTITION BY zone_id, streak ORDER BY date) AS streak_length
    FROM (
        SELECT *, date - CAST(row_number() OVER (PARTITION BY zone_id ORDER BY date) AS INT) AS streak
        FROM days
        WHERE alerts > 0
    )
)
SELECT
    d.zone_id, d.date,
    d.alerts AS alert_count,
    CAST(count(*) AS INT) AS week_days,
    100 * sum(w.alerts) / nullif(sum(w.rated), 0) AS week_alert_pct,
    sum(w.humidity_sum) / nullif(sum(w.humidity_count), 0) AS week_humidity_pct,
    CAST(coalesce(streak_length, 0) AS INT) AS streak_days
FROM days AS d
LEFT JOIN streaks USING (zone_id, date)
JOIN days AS w ON w.zone_id = d.zone_id AND d.date - w.date BETWEEN 0 AND 6
GROUP BY ALL
