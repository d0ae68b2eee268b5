${silver_rows_by_document}
