WITH RECURSIVE kept AS (
    SELECT run_date, e ->> 'sensor_id' AS sensor_id, e ->> 'timestamp' AS written_as, e
    FROM (SELECT run_date, unnest(elements) AS e FROM (${opened_documents}) WHERE age = 1)
    WHERE starts_with(e ->> 'timestamp', CAST(run_date AS VARCHAR))
),
nodes(run_date, sensor_id, written_as, field_path, node) AS (
    SELECT run_date, sensor_id, written_as, member.key, member.value
    FROM kept, json_each(e) AS member
    WHERE member.key NOT IN (
        'sensor_id', 'zone_id', 'zone_name', 'timestamp', 'temperature_f', 'humidity_pct', 'wind_speed_mph',
        'pm25_ugm3', 'battery_pct', 'latitude', 'longitude', 'wildfire_risk'
    )
    UNION ALL
    SELECT
        run_date, sensor_id, written_as,
        field_path || if(json_type(node) = 'ARRAY', '[' || member.key || ']', '.' || member.key),
        member.value
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT
    run_date, sensor_id,
    ${instant_of_text(written_as)} AS timestamp,
    field_path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN node ->> '$' END AS text_value,
    CASE WHEN json_type(node) NOT IN ('VARCHAR', 'BOOLEAN') THEN TRY_CAST(node ->> '$' AS DOUBLE) END AS number_value,
    CASE WHEN json_type(node) = 'BOOLEAN' THEN (node ->> '$') = 'true' END AS boolean_value
FROM nodes
WHERE json_type(node) NOT IN ('ARRAY', 'OBJECT', 'NULL')
