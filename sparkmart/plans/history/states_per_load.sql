-- Each breed's cleaned state at each of its loads, and the fields that differ from the load before.
WITH states AS (
    SELECT * EXCLUDE (_dlt_id), name AS breed_name, temperament AS traits
    FROM {{trimmed_rows}}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, _dlt_load_id ORDER BY _dlt_id DESC) = 1
), cells AS (
    SELECT *, row_number() OVER by_load AS number, value IS DISTINCT FROM lag(value) OVER by_load AS differs
    FROM states UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id, _dlt_load_id, breed_name, traits))))
    WINDOW by_load AS (PARTITION BY id, field ORDER BY _dlt_load_id)
)
SELECT
    id AS breed_id, _dlt_load_id AS load_id, number, breed_name, traits AS temperament,
    coalesce(list(field ORDER BY field) FILTER (differs AND number > 1), []) AS changed_fields
FROM cells
GROUP BY ALL
