SELECT
    strftime(responses.run_at, 'raw_%Y%m%dT%H%M%SZ') AS archive_name,
    count(DISTINCT response_id) AS responses,
    count(position) AS records,
    count(DISTINCT id) AS distinct_ids,
    coalesce(sum(len(list_filter(json_type(record, '$.*'), lambda type: type != 'NULL'))), 0)::BIGINT AS fields
FROM api_responses AS responses
JOIN {{ingest_outcomes}} USING (response_id)
LEFT JOIN {{response_records}} USING (response_id)
WHERE reason IS NULL
GROUP BY 1
