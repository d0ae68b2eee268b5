WITH pairs AS (
    SELECT
        zone_id,
        unnest(
            ['humidity_pct', 'humidity_pct', 'humidity_pct', 'pm25_ugm3', 'pm25_ugm3', 'temperature_f']
        ) AS metric_a,
        unnest(
            [
                'pm25_ugm3', 'temperature_f', 'wind_speed_mph', 'temperature_f', 'wind_speed_mph',
                'wind_speed_mph'
            ]
        ) AS metric_b,
        unnest([humidity_pct, humidity_pct, humidity_pct, pm25_ugm3, pm25_ugm3, temperature_f]) AS a,
        unnest([pm25_ugm3, temperature_f, wind_speed_mph, temperature_f, wind_speed_mph, wind_speed_mph]) AS b
    FROM readings
    WHERE zone_id IS NOT NULL
        AND temperature_f BETWEEN -60 AND 160
        AND humidity_pct BETWEEN 0 AND 100
        AND wind_speed_mph BETWEEN 0 AND 200
        AND pm25_ugm3 >= 0
        AND isfinite(pm25_ugm3)
)
SELECT
    zone_id, metric_a, metric_b,
    count(*) AS row_count,
    if(count(DISTINCT a) > 1 AND count(DISTINCT b) > 1, corr(a, b), NULL) AS correlation
FROM pairs
GROUP BY ALL
