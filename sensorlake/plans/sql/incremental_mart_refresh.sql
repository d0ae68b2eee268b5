WITH winners AS (${winning_deliveries}),
touched AS (
    SELECT run_date
    FROM winners
    UNION
    SELECT run_date
    FROM readings
    SEMI JOIN winners USING (sensor_id, timestamp)
),
merged AS (${late_reading_upsert})
SELECT *, run_date IN (FROM touched) AS refreshed
FROM (${sensor_figures(merged)})
