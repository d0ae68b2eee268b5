WITH timed AS (
    SELECT
        *,
        (epoch_us(received_at) - epoch_us(instant)) / 1e6 AS lag,
        max(instant) OVER (PARTITION BY feed_id ORDER BY seq_no) AS newest
    FROM (SELECT feed_id, seq_no, received_at, ${instant_of_text(timestamp)} AS instant FROM feed_readings)
    WHERE instant IS NOT NULL
)
SELECT
    feed_id,
    count(*) AS row_count,
    list(lag ORDER BY lag)[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS median_lag,
    list(lag ORDER BY lag)[CAST(ceil(0.95 * count(*)) AS BIGINT)] AS p95_lag,
    max(lag) AS max_lag,
    count(*) FILTER (instant < newest) AS out_of_order,
    count(*) FILTER (received_at > date_trunc('day', instant) + INTERVAL 25 HOUR) AS after_deadline
FROM timed
GROUP BY feed_id
