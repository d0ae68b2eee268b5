SELECT run_date, object_key, strlen(body) AS byte_count, sha256(body) AS sha256, 'new' AS status
FROM bronze_files
