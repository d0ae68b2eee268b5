WITH roster AS (
    SELECT *, unnest((SELECT list(DISTINCT run_date) FROM readings)) AS run_date
    FROM (${placed_sensors})
),
silent AS (FROM roster ANTI JOIN readings USING (run_date, sensor_id)),
active AS (FROM roster SEMI JOIN readings USING (run_date, sensor_id)),
backups AS (
    SELECT
        s.run_date, s.sensor_id,
        a.sensor_id AS backup_id,
        ${great_circle_km(s, a)} AS distance_km,
        row_number() OVER (PARTITION BY s.run_date, s.sensor_id ORDER BY distance_km, backup_id) AS rank
    FROM silent AS s
    JOIN active AS a USING (run_date)
    WHERE distance_km <= 5
    QUALIFY rank <= 3
)
SELECT run_date, sensor_id, CAST(coalesce(rank, 0) AS INT) AS place, backup_id, distance_km
FROM silent
LEFT JOIN backups USING (run_date, sensor_id)
