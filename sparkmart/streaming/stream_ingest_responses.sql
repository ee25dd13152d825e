SELECT
    load_id,
    count(DISTINCT response_id) FILTER (reason IS NULL) AS accepted,
    count(reason) AS rejected,
    count(position) AS records,
    count(DISTINCT id) AS distinct_ids,
    count(position) - count(id) AS null_ids
FROM {{ingest_outcomes}} LEFT JOIN {{response_records}} USING (response_id, load_id)
GROUP BY ALL
