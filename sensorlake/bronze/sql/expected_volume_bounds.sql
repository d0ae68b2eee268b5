WITH headers AS (
    SELECT
        object_key,
        ${header_integer(sensor_count)} AS sensors,
        ${header_integer(interval_seconds)} AS seconds,
        len(elements) AS actual_count
    FROM (${opened_documents})
    WHERE elements IS NOT NULL
)
SELECT
    object_key,
    if(sensors > 0, sensors, 12) AS sensor_count,
    if(seconds > 0, seconds, 300) AS interval_seconds,
    CAST(CAST(sensor_count AS HUGEINT) * 86400 * 8 // (interval_seconds * 10) AS BIGINT) AS expected_min,
    CAST(CAST(sensor_count AS HUGEINT) * 86400 * 12 // (interval_seconds * 10) AS BIGINT) AS expected_max,
    actual_count,
    CASE
        WHEN actual_count < expected_min THEN 'low'
        WHEN actual_count > expected_max THEN 'high'
        ELSE 'ok'
    END AS verdict
FROM headers
