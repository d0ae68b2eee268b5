WITH raw AS (FROM feed_readings WHERE starts_with(timestamp, CAST(run_date AS VARCHAR))),
silver AS (${typed_rows}),
passing AS (${passing_rows(silver)}) ${sensor_figures(passing)}
