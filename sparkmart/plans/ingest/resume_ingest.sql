WITH stored AS (
    SELECT _dlt_load_id AS load_id, id, false AS added FROM breed_raw
    UNION ALL
    SELECT load_id, id, true FROM {{response_records}} WHERE load_id NOT IN (SELECT _dlt_load_id FROM breed_raw)
)
SELECT
    load_id,
    count(*) FILTER (NOT added) AS rows_before,
    count(*) AS rows_after,
    count(*) FILTER (added) AS rows_added,
    count(DISTINCT id) AS distinct_ids
FROM stored
GROUP BY ALL
