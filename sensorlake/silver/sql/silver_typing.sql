SELECT * EXCLUDE (feed_id, run_date, received_at, written_as)
FROM (WITH raw AS (FROM feed_readings) ${typed_rows})
