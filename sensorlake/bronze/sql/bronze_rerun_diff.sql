WITH pairs AS (
    SELECT feed_id, run_date, min(object_key) AS old_key, max(object_key) AS new_key
    FROM (${opened_documents})
    WHERE age <= 2
    GROUP BY ALL
    HAVING count(*) = 2
),
contents AS (
    SELECT DISTINCT
        feed_id, run_date, age, sensor_id, written_as,
        {
            'risk': wildfire_risk,
            'metrics': [temperature_f, humidity_pct, wind_speed_mph, pm25_ugm3, battery_pct]
        } AS content
    FROM (WITH raw AS (${raw_elements}) ${typed_rows})
    WHERE age <= 2 AND sensor_id IS NOT NULL AND written_as IS NOT NULL
),
keys AS (
    SELECT
        feed_id, run_date,
        count(*) FILTER (age = 2) AS in_old,
        count(*) FILTER (age = 1) AS in_new,
        count(DISTINCT content) AS in_either
    FROM contents
    GROUP BY feed_id, run_date, sensor_id, written_as
)
SELECT
    feed_id, run_date, old_key, new_key,
    count(*) FILTER (in_old = 0) AS added,
    count(*) FILTER (in_new = 0) AS removed,
    count(*) FILTER (least(in_old, in_new) BETWEEN 1 AND in_either - 1) AS changed,
    count(*) FILTER (least(in_old, in_new) = in_either) AS unchanged
FROM pairs
LEFT JOIN keys USING (feed_id, run_date)
GROUP BY ALL
