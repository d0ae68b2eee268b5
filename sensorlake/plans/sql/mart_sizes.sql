-- Per day, what the marts of the rows in $1 would hold.
SELECT
    run_date,
    count(DISTINCT (zone_id, zone_name, CAST(timestamp AS DATE))) AS zone_groups,
    count(DISTINCT (sensor_id, zone_id, CAST(timestamp AS DATE))) AS sensor_groups,
    count(*) AS summed_readings,
    count(*) FILTER (wildfire_risk IN ('HIGH', 'CRITICAL')) AS summed_alerts
FROM $1
GROUP BY run_date
