WITH silver AS (${silver_transform}),
passing AS (${passing_rows(silver)}) ${zone_figures(passing)}
