WITH outcomes AS (
    WITH api_responses AS (SELECT archive_id AS response_id, load_id, 200 AS http_status, body FROM raw_archive)
    SELECT * FROM {{ingest_outcomes}}
), missing AS (
    SELECT response_id, count(*) AS missing_records
    FROM (
        SELECT response_id, to_json(row(*COLUMNS(* EXCLUDE (response_id, position, archived_at))))::VARCHAR AS content
        FROM {{archived_rows}}
    )
    WHERE content NOT IN (SELECT to_json(row(*COLUMNS(*)))::VARCHAR FROM breed_raw)
    GROUP BY response_id
)
SELECT
    archive_id::VARCHAR AS archive_name,
    (timezone('UTC', now())::DATE - archived_at::DATE)::INTEGER AS age_days,
    records,
    coalesce(missing.missing_records, 0) AS missing_records,
    CASE
        WHEN age_days < 90 THEN 'keep' WHEN missing.missing_records > 0 THEN 'only_copy'
        WHEN reason IS NOT NULL THEN 'unreadable' ELSE 'expire'
    END AS verdict
FROM raw_archive JOIN outcomes ON response_id = archive_id LEFT JOIN missing USING (response_id)
