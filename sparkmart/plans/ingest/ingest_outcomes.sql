WITH judged AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
        WHEN json_type(json) != 'ARRAY' OR NOT list_has_all(['OBJECT'], json_type(json, '$[*]')) THEN 'not_a_list'
    END AS reason
    FROM (SELECT *, if(json_valid(body), body, NULL) AS json FROM api_responses)
)
SELECT
    response_id, load_id,
    if(reason IS NULL, 'success', 'error') AS status,
    if(reason IS NULL, 200, 500) AS code,
    reason,
    if(reason IS NULL, json_array_length(json), 0)::BIGINT AS records
FROM judged
