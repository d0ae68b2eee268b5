-- The instant of ISO 8601 text $1, else null.
CASE
    WHEN regexp_full_match(
        $1,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?)?'
    )
        AND $1 NOT LIKE '0000%'
        THEN CAST(TRY_CAST(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS TIMESTAMPTZ) - CASE
            WHEN regexp_matches($1, '[+-]\d\d:\d\d$')
                THEN to_minutes(
                    if($1[-6] = '-', -1, 1) * (60 * TRY_CAST($1[-5:-4] AS INT) + TRY_CAST($1[-2:] AS INT))
                )
            ELSE INTERVAL 0 MINUTE
        END
END
