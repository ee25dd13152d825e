-- Every raw row in the columns of the staging model.
SELECT
    id AS breed_id, name AS breed_name, breed_group, bred_for, origin, country_code, temperament, description, history,
    weight__metric AS weight_metric_raw,
    weight__imperial AS weight_imperial_raw,
    try_cast(regexp_extract(weight__metric, '^[0-9]+') AS BIGINT) AS weight_kg_min,
    try_cast(regexp_extract(weight__metric, '[0-9]+$') AS BIGINT) AS weight_kg_max,
    height__metric AS height_metric_raw,
    height__imperial AS height_imperial_raw,
    try_cast(regexp_extract(height__metric, '^[0-9]+') AS BIGINT) AS height_cm_min,
    try_cast(regexp_extract(height__metric, '[0-9]+$') AS BIGINT) AS height_cm_max,
    life_span AS life_span_raw,
    try_cast(regexp_extract(life_span, '^[0-9]+') AS BIGINT) AS life_span_years_min,
    try_cast(regexp_extract(life_span, '([0-9]+)[ \t-\r]*(year|Years)', 1) AS BIGINT) AS life_span_years_max,
    reference_image_id, _dlt_load_id, _dlt_id
FROM {{trimmed_rows}}
