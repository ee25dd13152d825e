SELECT * FROM {{ingest_outcomes}}
