"""Jobs that ingest fetched responses and parsed records into the raw table."""
