SELECT * EXCLUDE (object_key) FROM (${silver_rows_by_document})
