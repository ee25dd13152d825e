WITH faults AS (
    SELECT DISTINCT ON (_dlt_id)
        _dlt_load_id AS load_id,
        breed_id IS NULL AS null_id,
        breed_name IS NULL AS null_name,
        weight_kg_min / 2 + weight_kg_max / 2 NOT BETWEEN 0.5 AND 120 AS bad_weight,
        height_cm_min / 2 + height_cm_max / 2 NOT BETWEEN 10 AND 120 AS bad_height,
        life_span_years_min / 2 + life_span_years_max / 2 NOT BETWEEN 1 AND 30 AS bad_life_span,
        null_id OR null_name OR bad_weight OR bad_height OR bad_life_span AS failing_rows
    FROM {{parsed_rows}}
)
SELECT load_id, count(*) AS checked, count(nullif(COLUMNS(* EXCLUDE (load_id)), false)) FROM faults GROUP BY load_id
