SELECT a.sensor_id, b.sensor_id AS neighbour_id
FROM (${placed_sensors}) AS a
JOIN (${placed_sensors}) AS b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
WHERE a.sensor_id != b.sensor_id AND ${great_circle_km(a, b)} <= 2
