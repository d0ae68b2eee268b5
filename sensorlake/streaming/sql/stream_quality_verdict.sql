SELECT
    run_date,
    max(observed) FILTER (check_no = 1) AS row_count,
    CAST(sum(observed) FILTER (check_no BETWEEN 3 AND 10) AS BIGINT) AS null_values,
    CAST(sum(observed) FILTER (check_no BETWEEN 11 AND 15) AS BIGINT) AS out_of_range_values,
    max(observed) FILTER (check_no = 16) AS duplicate_keys,
    max(observed) FILTER (check_no = 17) AS sensor_count,
    bool_and(passed) AS passed
FROM (${quality_gate})
GROUP BY run_date
HAVING row_count > 0
