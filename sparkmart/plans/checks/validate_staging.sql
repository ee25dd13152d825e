WITH counts AS (
    SELECT
        count(DISTINCT breed_id) FILTER (id_holders > 1) AS "breed_id.unique",
        count(*) - count(breed_id) AS "breed_id.not_null",
        count(*) - count(breed_name) AS "breed_name.not_null"
    FROM (SELECT *, count(*) OVER (PARTITION BY breed_id) AS id_holders FROM {{stage_breeds}})
)
SELECT test_id, 'error' AS severity, failures, if(failures = 0, 'pass', 'fail') AS status
FROM counts UNPIVOT (failures FOR test_id IN (COLUMNS(*)))
