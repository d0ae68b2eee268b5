WITH hours AS (
    SELECT zone_id, date_trunc('hour', timestamp) AS hour_start, avg(pm25_ugm3) AS hour_pm25
    FROM (${zone_readings})
    WHERE pm25_ugm3 >= 0 AND isfinite(pm25_ugm3)
    GROUP BY ALL
)
SELECT
    h.*,
    CAST(count(*) AS INT) AS hours_covered,
    if(count(*) >= 18, avg(d.hour_pm25), NULL) AS day_pm25,
    max(d.hour_pm25) AS peak_hour_pm25
FROM hours AS h
JOIN hours AS d
    ON d.zone_id = h.zone_id
    AND d.hour_start BETWEEN h.hour_start - INTERVAL 23 HOUR AND h.hour_start
GROUP BY ALL
