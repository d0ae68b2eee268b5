WITH winners AS (${winning_deliveries})
SELECT *, 'updated' AS action
FROM winners
SEMI JOIN readings USING (sensor_id, timestamp)
UNION ALL
SELECT *, 'inserted'
FROM winners
ANTI JOIN readings USING (sensor_id, timestamp)
UNION ALL
SELECT run_date, * EXCLUDE (run_date, ingested_at), 'kept'
FROM readings
ANTI JOIN winners USING (sensor_id, timestamp)
