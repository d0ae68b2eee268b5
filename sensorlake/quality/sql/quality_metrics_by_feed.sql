SELECT run_date, feed_id, count(*) AS row_count, count(DISTINCT sensor_id) AS sensor_count, ${defect_counts}
FROM readings
LEFT JOIN (SELECT sensor_id, feed_id FROM sensors) USING (sensor_id)
GROUP BY run_date, feed_id
