WITH stored AS (
    SELECT DISTINCT _dlt_load_id AS load_id, _dlt_id, to_json(row(*COLUMNS(*)))::VARCHAR AS content FROM breed_raw
), restored AS (
    SELECT _dlt_load_id AS load_id, _dlt_id, to_json(row(*COLUMNS(* EXCLUDE (response_id, position))))::VARCHAR AS content
    FROM {{restore_from_archive}}
)
SELECT
    load_id,
    count(*) FILTER (stored.content = restored.content) AS restorable,
    count(*) FILTER (stored.content != restored.content) AS altered,
    count(*) FILTER (restored.content IS NULL) AS not_archived,
    count(*) FILTER (stored.content IS NULL) AS not_loaded
FROM stored FULL JOIN restored USING (load_id, _dlt_id)
GROUP BY load_id
