-- The elements of the accepted responses, as JSON, each with its id if that is an integer.
WITH lists AS (
    SELECT response_id, responses.load_id, run_at, json_extract(if(reason IS NULL, body, '[]'), '$[*]') AS elements
    FROM api_responses AS responses JOIN {{ingest_outcomes}} USING (response_id)
), records AS (
    SELECT * EXCLUDE (elements), unnest(range(len(elements)))::INTEGER AS position, unnest(elements) AS record
    FROM lists
)
SELECT *, if(json_type(record, '$.id') LIKE '%BIGINT', try_cast(record ->> 'id' AS BIGINT), NULL) AS id FROM records
