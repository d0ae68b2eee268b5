count(*) FILTER (sensor_id IS NULL) AS null_sensor_id,
count(*) FILTER (zone_id IS NULL) AS null_zone_id,
count(*) FILTER (timestamp IS NULL) AS null_timestamp,
count(*) FILTER (temperature_f IS NULL) AS null_temperature_f,
count(*) FILTER (humidity_pct IS NULL) AS null_humidity_pct,
count(*) FILTER (wind_speed_mph IS NULL) AS null_wind_speed_mph,
count(*) FILTER (pm25_ugm3 IS NULL) AS null_pm25_ugm3,
count(*) FILTER (battery_pct IS NULL) AS null_battery_pct,
count(*) FILTER (temperature_f NOT BETWEEN -60 AND 160) AS bad_temperature_f,
count(*) FILTER (humidity_pct NOT BETWEEN 0 AND 100) AS bad_humidity_pct,
count(*) FILTER (wind_speed_mph NOT BETWEEN 0 AND 200) AS bad_wind_speed_mph,
count(*) FILTER (pm25_ugm3 < 0) AS bad_pm25_ugm3,
count(*) FILTER (battery_pct NOT BETWEEN 0 AND 100) AS bad_battery_pct
