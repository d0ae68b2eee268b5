-- The rows of both marts over table $1, each as one text.
SELECT run_date, 'wildfire_risk' AS mart, CAST(zones AS VARCHAR) AS content
FROM (${zone_figures($1)}) AS zones
UNION ALL
SELECT run_date, 'sensor_ops', CAST(units AS VARCHAR)
FROM (${sensor_figures($1)}) AS units
