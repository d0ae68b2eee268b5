-- The rows of `raw`, typed. `written_as` keeps the timestamp's text.
SELECT
    * EXCLUDE (t, h, w, p, b) REPLACE (
        ${instant_of_text(timestamp)} AS timestamp,
        ${decimal_rounding(t, 2)} AS temperature_f,
        ${decimal_rounding(h, 2)} AS humidity_pct,
        ${decimal_rounding(w, 2)} AS wind_speed_mph,
        ${decimal_rounding(p, 2)} AS pm25_ugm3,
        ${decimal_rounding(b, 1)} AS battery_pct
    ),
    wildfire_risk IN ('HIGH', 'CRITICAL') AS is_alert
FROM (
    SELECT
        *,
        timestamp AS written_as,
        ${number_of_text(temperature_f)} AS t,
        ${number_of_text(humidity_pct)} AS h,
        ${number_of_text(wind_speed_mph)} AS w,
        ${number_of_text(pm25_ugm3)} AS p,
        ${number_of_text(battery_pct)} AS b
    FROM raw
)
