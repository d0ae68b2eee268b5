"""Bronze layer: ingestion, parsing and auditing of raw JSON documents."""
