WITH fields AS (
    SELECT
        *,
        if(field_name = 'timestamp', ${instant_of_text(text)} IS NULL, ${number_of_text(text)} IS NULL) AS lost
    FROM (
        SELECT
            feed_id,
            unnest(
                ['timestamp', 'temperature_f', 'humidity_pct', 'wind_speed_mph', 'pm25_ugm3', 'battery_pct']
            ) AS field_name,
            unnest([timestamp, temperature_f, humidity_pct, wind_speed_mph, pm25_ugm3, battery_pct]) AS text
        FROM feed_readings
    )
),
commonest AS (
    SELECT feed_id, field_name, text AS top_bad_text, count(*) AS frequency
    FROM fields
    WHERE lost AND text IS NOT NULL
    GROUP BY feed_id, field_name, text
    QUALIFY row_number() OVER (PARTITION BY feed_id, field_name ORDER BY frequency DESC, text) = 1
)
SELECT
    feed_id, field_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    count(text) FILTER (lost) AS unreadable_count,
    top_bad_text,
    coalesce(frequency, 0) AS top_bad_count
FROM fields
LEFT JOIN commonest USING (feed_id, field_name)
GROUP BY ALL
