WITH heard AS (
    SELECT
        sensor_id,
        count(*) AS row_count,
        max(timestamp) AS last_seen,
        first(zone_id ORDER BY timestamp DESC, zone_id) FILTER (
            timestamp IS NOT NULL AND zone_id IS NOT NULL
        ) AS reported_zone
    FROM readings
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id
)
SELECT
    sensor_id,
    coalesce(row_count, 0) AS reading_count,
    last_seen,
    zone_id AS listed_zone,
    reported_zone,
    CASE
        WHEN feed_id IS NULL THEN 'unlisted'
        WHEN reading_count = 0 THEN 'never_reported'
        WHEN listed_zone != reported_zone THEN 'zone_differs'
        ELSE 'ok'
    END AS status
FROM heard
FULL JOIN sensors USING (sensor_id)
