SELECT
    merged.*,
    CASE
        WHEN stored._dlt_id IS NULL THEN 'inserted'
        WHEN (stored._dlt_load_id, stored._dlt_id) = (merged._dlt_load_id, merged._dlt_id) THEN 'kept'
        ELSE 'updated'
    END AS action
FROM (WITH breed_raw AS {{raw_and_incoming_rows}} SELECT * FROM {{stage_breeds}}) AS merged
LEFT JOIN {{stage_breeds}} AS stored ON stored.breed_id IS NOT DISTINCT FROM merged.breed_id
