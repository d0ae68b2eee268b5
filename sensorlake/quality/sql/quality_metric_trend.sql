WITH daily AS (
    SELECT run_date, metric, count(*) AS row_count, count(*) FILTER (NOT valid) AS bad_count
    FROM (${metric_values})
    GROUP BY ALL
)
SELECT *, coalesce(bad_rate > 2 * baseline_rate, false) AS degraded
FROM (
    SELECT
        *,
        bad_count / row_count AS bad_rate,
        (
            SELECT sum(bad_count) / sum(row_count)
            FROM daily AS earlier
            WHERE earlier.metric = daily.metric AND daily.run_date - earlier.run_date BETWEEN 1 AND 7
        ) AS baseline_rate
    FROM daily
)
