WITH breeds AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY breed_id) AS id_holders,
        count(*) OVER (PARTITION BY breed_name) AS name_holders
    FROM {{build_dim_breed}}
), counts AS (
    SELECT
        count(*) - count(COLUMNS('^(breed_id|breed_name|.*family_friendly.*)$')) AS '\1.not_null',
        count(*) - count(breed_name) AS "breed_name.expect_not_null",
        count(DISTINCT breed_id) FILTER (id_holders > 1) AS "breed_id.unique",
        count(DISTINCT breed_name) FILTER (name_holders > 1) AS "breed_name.unique",
        (typeof(min(breed_id)) != 'BIGINT')::BIGINT AS "breed_id.type",
        count(*) FILTER (length(breed_name) NOT BETWEEN 2 AND 100) AS "breed_name.length",
        count(*) FILTER (family_friendly_category NOT IN (
            'highly_family_friendly', 'family_friendly', 'moderately_suitable', 'less_suitable', 'unknown'
        )) AS "family_friendly_category.in_set",
        (count(*) NOT BETWEEN 50 AND 500)::BIGINT AS "table.row_count",
        (count(*) != (SELECT count(*) FROM {{stage_breeds}}))::BIGINT AS "table.equal_rowcount"
    FROM breeds
)
SELECT test_id, 'error' AS severity, failures, if(failures = 0, 'pass', 'fail') AS status
FROM counts UNPIVOT (failures FOR test_id IN (COLUMNS(*)))
