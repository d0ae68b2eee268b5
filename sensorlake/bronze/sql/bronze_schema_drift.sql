WITH objects AS (
    SELECT
        *,
        [
            'sensor_id', 'zone_id', 'zone_name', 'timestamp', 'temperature_f', 'humidity_pct', 'wind_speed_mph',
            'pm25_ugm3', 'battery_pct', 'latitude', 'longitude', 'wildfire_risk'
        ] AS known_fields
    FROM (SELECT run_date, object_key, unnest(elements) AS e FROM (${opened_documents}))
    WHERE json_type(e) = 'OBJECT'
),
fields AS (SELECT *, unnest(list_distinct(json_keys(e) || known_fields)) AS field_name FROM objects)
SELECT
    run_date, field_name,
    CASE coalesce(json_type(e, '/' || field_name), 'ABSENT')
        WHEN 'ABSENT' THEN 'absent'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS kind,
    list_contains(known_fields, field_name) AS known,
    count(*) AS element_count,
    count(DISTINCT object_key) AS file_count
FROM fields
GROUP BY ALL
