-- Text $1 as a decimal number, NaN or an infinity, else null.
CASE
    WHEN regexp_full_match($1, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
        THEN TRY_CAST(trim($1) AS DOUBLE)
END
