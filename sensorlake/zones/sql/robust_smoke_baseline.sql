WITH RECURSIVE clipping AS (
    SELECT zone_id, count(*) AS value_count, 0 AS rounds, list(pm25_ugm3) AS kept
    FROM readings
    WHERE zone_id IS NOT NULL AND pm25_ugm3 >= 0 AND isfinite(pm25_ugm3)
    GROUP BY zone_id
    UNION ALL
    SELECT zone_id, value_count, rounds + 1, remaining
    FROM (
        SELECT *, list_filter(kept, lambda value: abs(value - mean) <= 3 * deviation + 1e-10) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM clipping)
    )
    WHERE len(remaining) < len(kept)
)
SELECT
    zone_id, value_count,
    len(kept) AS kept_count,
    rounds,
    list_avg(kept) AS baseline_pm25,
    list_stddev_pop(kept) AS stddev_pm25,
    list_max(kept) AS max_kept_pm25
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY zone_id)
