SELECT
    ${date_of_text(written_as)} AS run_date,
    * EXCLUDE (seq_no, feed_id, run_date, received_at, written_as, is_alert)
FROM (WITH raw AS (FROM feed_readings) ${typed_rows})
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY seq_no DESC) = 1
