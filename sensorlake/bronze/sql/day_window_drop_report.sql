WITH dated AS (
    SELECT
        object_key,
        true AS present,
        ${date_of_text(timestamp)} AS written,
        ${instant_of_text(timestamp)} AS instant
    FROM (${raw_elements})
)
SELECT
    feed_id, run_date,
    count(present) AS total,
    count(*) FILTER (written = run_date) AS kept,
    count(*) FILTER (written < run_date) AS dropped_earlier,
    count(*) FILTER (written > run_date) AS dropped_later,
    count(present) FILTER (written IS NULL) AS dropped_undated,
    count(*) FILTER (written = run_date AND instant IS NULL) AS kept_unreadable,
    count(*) FILTER (written = run_date AND CAST(instant AS DATE) != run_date) AS kept_other_utc_day
FROM (${opened_documents})
LEFT JOIN dated USING (object_key)
WHERE age = 1
GROUP BY ALL
