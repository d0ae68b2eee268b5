WITH redone AS (SELECT DATE '2025-09-01' + CAST(unnest(range(4)) AS INT) AS run_date),
all_days AS (FROM redone UNION SELECT run_date FROM readings),
silver AS (
    FROM readings ANTI JOIN redone USING (run_date) UNION ALL BY NAME FROM (
        ${silver_transform}
    ) SEMI JOIN redone USING (run_date)
),
passing_now AS (${passing_rows(silver)}),
in_gold AS (
    FROM passing_now UNION ALL BY NAME FROM (${passing_rows(readings)}) ANTI JOIN passing_now USING (run_date)
)
SELECT
    run_date,
    run_date IN (FROM redone) AS backfilled,
    silver_rows,
    failed_checks = 0 AS passed,
    coalesce(zone_groups, 0) AS zone_rows,
    coalesce(sensor_groups, 0) AS sensor_rows,
    coalesce(summed_readings, 0) AS gold_readings
FROM (${day_verdicts(silver, all_days)})
LEFT JOIN (${mart_sizes(in_gold)}) USING (run_date)
