SELECT
    CAST(timestamp AS DATE) AS date,
    cells_per_degree,
    CAST(floor(latitude * cells_per_degree) AS INT) AS cell_y,
    CAST(floor(longitude * cells_per_degree) AS INT) AS cell_x,
    count(DISTINCT sensor_id) AS sensor_count,
    count(*) FILTER (wildfire_risk = 'LOW') AS low_count,
    count(*) FILTER (wildfire_risk = 'MODERATE') AS moderate_count,
    count(*) FILTER (wildfire_risk = 'HIGH') AS high_count,
    count(*) FILTER (wildfire_risk = 'CRITICAL') AS critical_count,
    count(*) - low_count - moderate_count - high_count - critical_count AS other_count
FROM (
    SELECT *, unnest([2, 8, 32]) AS cells_per_degree
    FROM readings
    WHERE timestamp IS NOT NULL
        AND latitude BETWEEN -90 AND 90
        AND longitude BETWEEN -180 AND 180
        AND (latitude != 0 OR longitude != 0)
)
GROUP BY 1, 2, 3, 4
