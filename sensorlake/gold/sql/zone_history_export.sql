WITH passing AS (${passing_rows(readings)}),
history AS (
    SELECT
        zone_id, date,
        CAST(sum(reading_count) AS BIGINT) AS reading_count,
        CAST(coalesce(sum(alert_count), 0) AS BIGINT) AS alert_count,
        max(max_temp_f) AS max_temp_f,
        max(max_wind_mph) AS max_wind_mph,
        min(min_humidity_pct) AS min_humidity_pct
    FROM (${zone_figures(passing)})
    GROUP BY zone_id, date
)
SELECT *, lag(date) OVER by_date AS previous_date, alert_count - lag(alert_count) OVER by_date AS alert_change
FROM history
WINDOW by_date AS (PARTITION BY zone_id ORDER BY date)
