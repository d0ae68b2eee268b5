-- The header field $1 of `document` if it is an integer.
CASE WHEN regexp_full_match(document ->> '$1', '\s*[+-]?\d+\s*') THEN TRY_CAST(document ->> '$1' AS BIGINT) END
