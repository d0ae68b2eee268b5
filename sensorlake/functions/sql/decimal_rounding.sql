-- Double $1 rounded half away from zero to $2 places, on its decimal digits.
coalesce(CAST(CAST(round(TRY_CAST(CAST($1 AS VARCHAR) AS DECIMAL(38, 18)), $2) AS VARCHAR) AS DOUBLE), $1)
