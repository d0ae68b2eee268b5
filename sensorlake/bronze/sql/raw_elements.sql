-- Every element of every file, with its fields as text.
SELECT
    object_key, feed_id, run_date, age,
    e ->> 'sensor_id' AS sensor_id,
    e ->> 'zone_id' AS zone_id,
    e ->> 'zone_name' AS zone_name,
    e ->> 'timestamp' AS timestamp,
    e ->> 'temperature_f' AS temperature_f,
    e ->> 'humidity_pct' AS humidity_pct,
    e ->> 'wind_speed_mph' AS wind_speed_mph,
    e ->> 'pm25_ugm3' AS pm25_ugm3,
    e ->> 'battery_pct' AS battery_pct,
    e ->> 'latitude' AS latitude,
    e ->> 'longitude' AS longitude,
    e ->> 'wildfire_risk' AS wildfire_risk
FROM (SELECT object_key, feed_id, run_date, age, unnest(elements) AS e FROM (${opened_documents}))
