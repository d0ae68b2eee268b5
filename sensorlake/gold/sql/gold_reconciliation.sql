WITH passed AS (${passing_rows(readings)}),
calendar_days AS (${history_calendar}),
screened_days AS (SELECT run_date FROM calendar_days ANTI JOIN passed USING (run_date)),
accepted AS (FROM (${acceptable_rows(readings)}) SEMI JOIN screened_days USING (run_date)),
published AS (FROM passed UNION ALL BY NAME FROM (${passing_rows(accepted)})),
merged AS (${late_reading_upsert}),
acceptable AS (FROM (${acceptable_rows(merged)}) SEMI JOIN screened_days USING (run_date)),
sides AS (
    SELECT *, 1 AS due, 0 AS due_if_rescued, 0 AS kept FROM (${mart_rows(merged)})
    UNION ALL SELECT *, 0, 1, 0 FROM (${mart_rows(acceptable)})
    UNION ALL SELECT *, 0, 0, 1 FROM (${mart_rows(published)})
),
balance AS (
    SELECT run_date, mart, sum(due) AS due, sum(due_if_rescued) AS due_if_rescued, sum(kept) AS kept
    FROM sides
    GROUP BY run_date, mart, content
)
SELECT
    run_date, mart,
    CAST(sum(due) AS BIGINT) AS due_rows,
    CAST(sum(kept) AS BIGINT) AS stored_rows,
    CAST(sum(least(due, kept)) AS BIGINT) AS matching_rows,
    CASE
        WHEN sum(kept) = 0 THEN 'unpublished'
        WHEN bool_and(kept = due) THEN 'current'
        WHEN bool_and(kept = due_if_rescued) THEN 'rescued'
        ELSE 'differs'
    END AS status
FROM balance
GROUP BY run_date, mart
