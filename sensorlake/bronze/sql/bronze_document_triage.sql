SELECT
    object_key,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN elements IS NULL THEN 'no_readings'
        WHEN len(elements) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    age > 1 AS superseded,
    ${header_integer(reading_count)} AS declared_count,
    len(elements) AS actual_count,
    declared_count = actual_count AS count_matches
FROM (${opened_documents})
