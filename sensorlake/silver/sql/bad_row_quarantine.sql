SELECT
    run_date,
    * EXCLUDE (run_date, broken),
    array_to_string(list_filter(range(3, 17), lambda number: broken[number - 2]), ',') AS reasons
FROM (
    SELECT
        *,
        [
            sensor_id IS NULL,
            zone_id IS NULL,
            timestamp IS NULL,
            temperature_f IS NULL,
            humidity_pct IS NULL,
            wind_speed_mph IS NULL,
            pm25_ugm3 IS NULL,
            battery_pct IS NULL,
            temperature_f NOT BETWEEN -60 AND 160,
            humidity_pct NOT BETWEEN 0 AND 100,
            wind_speed_mph NOT BETWEEN 0 AND 200,
            pm25_ugm3 < 0,
            battery_pct NOT BETWEEN 0 AND 100,
            count(*) OVER (PARTITION BY run_date, sensor_id, timestamp) > 1
        ] AS broken
    FROM readings
)
WHERE list_contains(broken, true)
