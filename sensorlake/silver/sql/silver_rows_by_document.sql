-- Silver with each row's object_key, and without ingested_at, which is the time of the run.
SELECT
    * EXCLUDE (feed_id, age, written_as) REPLACE (
        ${number_of_text(latitude)} AS latitude,
        ${number_of_text(longitude)} AS longitude
    )
FROM (WITH raw AS (${raw_elements}) ${typed_rows})
WHERE age = 1 AND starts_with(written_as, CAST(run_date AS VARCHAR))
