-- The real date that text $1 starts with, else null.
CASE WHEN regexp_matches($1, '^\d{4}-\d\d-\d\d') AND $1 NOT LIKE '0000%' THEN TRY_CAST($1[:10] AS DATE) END
