-- The mean of column $1, rounded half away from zero to 2 places in integer arithmetic.
CASE
    WHEN max(abs($1)) > 1e20 THEN avg($1)
    ELSE sign(sum(TRY_CAST($1 * 1e8 AS HUGEINT))) * (
        (abs(sum(TRY_CAST($1 * 1e8 AS HUGEINT))) + 500000 * count($1)) // nullif(1000000 * count($1), 0)
    ) / 100
END
