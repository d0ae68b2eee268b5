WITH silences AS (
    SELECT
        sensor_id,
        timestamp AS gap_start,
        lead(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS gap_end,
        epoch_us(coalesce(gap_end, max(timestamp) OVER ())) - epoch_us(timestamp) AS micros
    FROM (SELECT DISTINCT sensor_id, timestamp FROM (${sensor_readings}))
)
SELECT sensor_id, gap_start, gap_end, micros // 1000000 AS gap_seconds, gap_end IS NULL AS ongoing
FROM silences
WHERE micros > 5400000000
