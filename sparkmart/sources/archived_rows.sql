-- The raw rows that the readable files of the archive hold, under their recorded ids or else their places.
WITH api_responses AS (
    SELECT archive_id AS response_id, load_id, archived_at AS run_at, 200 AS http_status, body FROM raw_archive
)
SELECT records.* REPLACE (coalesce(row_ids[position + 1], _dlt_id) AS _dlt_id), archived_at
FROM {{ingest_responses}} AS records JOIN raw_archive ON archive_id = response_id
