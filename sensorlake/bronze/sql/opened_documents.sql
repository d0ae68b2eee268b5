-- Every file with its JSON object and its list of readings, each null if there is none.
SELECT
    *,
    CASE
        WHEN json_type(document -> 'readings') = 'ARRAY' THEN json_extract(document, '$.readings[*]')
    END AS elements
FROM (
    SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS document
    FROM (
        SELECT
            object_key, feed_id, run_date,
            CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS parsed,
            row_number() OVER (PARTITION BY feed_id, run_date ORDER BY object_key DESC) AS age
        FROM bronze_files
    )
)
