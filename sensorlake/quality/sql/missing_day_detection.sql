WITH present AS (
    SELECT 'bronze' AS layer, run_date
    FROM bronze_files
    UNION
    SELECT 'silver', run_date
    FROM readings
),
expected AS (
    SELECT unnest(['bronze', 'silver']) AS layer, CAST(day AS DATE) AS run_date
    FROM (SELECT unnest(range(min(run_date), max(run_date), INTERVAL 1 DAY)) AS day FROM present)
),
missing AS (
    SELECT
        *,
        run_date - CAST(row_number() OVER (PARTITION BY layer ORDER BY run_date) AS INT) AS stretch,
        run_date IN (SELECT run_date FROM present) AS elsewhere
    FROM (FROM expected EXCEPT FROM present)
)
SELECT
    layer,
    min(run_date) AS first_day,
    max(run_date) AS last_day,
    CAST(count(*) AS INT) AS day_count,
    CAST(count(*) FILTER (elsewhere) AS INT) AS days_in_other_layer
FROM missing
GROUP BY layer, stretch
