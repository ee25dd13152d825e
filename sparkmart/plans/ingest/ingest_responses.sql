WITH fields AS (
    SELECT
        response_id, position, id, load_id,
        record.name AS name, record.breed_group AS breed_group, record.bred_for AS bred_for,
        record.life_span AS life_span, record.temperament AS temperament, record.origin AS origin,
        record.country_code AS country_code, record.description AS description, record.history AS history,
        record.reference_image_id AS reference_image_id,
        record.weight.imperial AS weight__imperial, record.weight.metric AS weight__metric,
        record.height.imperial AS height__imperial, record.height.metric AS height__metric
    FROM {{response_records}}
)
SELECT
    response_id, position, id,
    if(json_type(COLUMNS(* EXCLUDE (response_id, position, id, load_id))) = 'VARCHAR',
        COLUMNS(* EXCLUDE (response_id, position, id, load_id)) ->> '$', NULL),
    load_id AS _dlt_load_id,
    response_id || '-' || position AS _dlt_id
FROM fields
