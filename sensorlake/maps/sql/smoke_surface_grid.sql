WITH levels AS (
    SELECT sensor_id, CAST(timestamp AS DATE) AS date, avg(pm25_ugm3) AS smoke
    FROM (${sensor_readings})
    WHERE pm25_ugm3 >= 0 AND isfinite(pm25_ugm3)
    GROUP BY ALL
),
candidates AS (
    SELECT
        *,
        CAST((CAST(longitude * 64 AS INT) + unnest(range(-22, 23)) + 34560) % 23040 - 11520 AS INT) AS grid_x
    FROM (
        SELECT *, CAST(CAST(latitude * 64 AS INT) + unnest(range(-3, 4)) AS INT) AS grid_y
        FROM (${placed_sensors})
        WHERE latitude BETWEEN -85 AND 85
    )
),
measured AS (
    SELECT sensor_id, grid_y, grid_x, ${great_circle_km(c, spot)} AS km
    FROM (SELECT *, {'latitude': grid_y / 64, 'longitude': grid_x / 64} AS spot FROM candidates) AS c
)
SELECT
    date, grid_y, grid_x,
    count(*) AS sensor_count,
    sum(smoke / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2)) AS pm25_estimate
FROM levels
JOIN measured USING (sensor_id)
WHERE km <= 3
GROUP BY ALL
