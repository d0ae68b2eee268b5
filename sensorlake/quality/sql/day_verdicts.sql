-- One row per day in $2 with its rows in $1 and its failed checks.
SELECT
    run_date,
    max(observed) FILTER (check_no = 1) AS silver_rows,
    CAST(count(*) FILTER (NOT passed) AS INT) AS failed_checks
FROM (${check_results($1, $2)})
GROUP BY run_date
