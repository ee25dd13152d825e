WITH counts AS (
    SELECT
        count(*) - count(breed_id) AS "breed_id.not_null",
        count(*) - count(temperament) AS "temperament.not_null",
        count(*) - count(temperament) AS "temperament.expect_not_null",
        count(breed_id) - count(*) FILTER (breed_id IN (SELECT breed_id FROM {{build_dim_breed}}))
            AS "breed_id.relationships",
        (typeof(min(breed_id)) != 'BIGINT')::BIGINT AS "breed_id.type",
        count(*) FILTER (length(temperament) NOT BETWEEN 2 AND 50) AS "temperament.length",
        count(DISTINCT (breed_id, temperament)) FILTER (copies > 1) AS "table.unique_combination",
        (count(*) NOT BETWEEN 100 AND 2000)::BIGINT AS "table.row_count",
        if(count(DISTINCT breed_id) >= 0.8 * (SELECT count(*) FROM {{build_dim_breed}}), 0, count(*))
            AS "table.coverage"
    FROM (SELECT *, count(*) OVER (PARTITION BY breed_id, temperament) AS copies FROM {{build_dim_temperaments}})
)
SELECT
    test_id,
    if(test_id = 'table.coverage', 'warn', 'error') AS severity,
    failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM counts UNPIVOT (failures FOR test_id IN (COLUMNS(*)))
