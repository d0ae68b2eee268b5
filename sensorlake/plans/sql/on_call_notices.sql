WITH troubles AS (
    SELECT run_date, 'gate_failed' AS cause, check_no, message AS example
    FROM (${quality_failure_messages})
    UNION ALL
    SELECT run_date, 'feed_' || status, 0, feed_id
    FROM (${bronze_freshness_alarm})
    WHERE status != 'on_time'
    UNION ALL
    SELECT run_date, 'document_unusable', 0, object_key
    FROM (${bronze_document_triage})
    JOIN bronze_files USING (object_key)
    WHERE status IN ('malformed', 'no_readings') AND NOT superseded
)
SELECT run_date, cause, count(*) AS affected, first(example ORDER BY check_no, example) AS example
FROM troubles
GROUP BY run_date, cause
