SELECT
    breed_id,
    (row_number() OVER by_load)::INTEGER AS version,
    load_id AS valid_from_load,
    lead(load_id) OVER by_load AS valid_to_load,
    coalesce(lead(number) OVER by_load, all_loads + 1) - number AS loads,
    breed_name, temperament, changed_fields
FROM (SELECT *, count(*) OVER (PARTITION BY breed_id) AS all_loads FROM {{states_per_load}})
WHERE number = 1 OR len(changed_fields) > 0
WINDOW by_load AS (PARTITION BY breed_id ORDER BY load_id)
