WITH counts AS (
    SELECT
        count(*) - count(breed_id) AS "breed_id.not_null",
        count(DISTINCT breed_id) FILTER (id_holders > 1) AS "breed_id.unique",
        (typeof(min(breed_id)) != 'BIGINT')::BIGINT AS "breed_id.type",
        count(breed_id) - count(*) FILTER (breed_id IN (SELECT breed_id FROM {{build_dim_breed}}))
            AS "breed_id.relationships",
        if(avg(life_span_years_avg) NOT BETWEEN 8 AND 18, 1, 0)::BIGINT AS "life_span_years_avg.mean",
        if(median(weight_kg_avg) NOT BETWEEN 5 AND 50, 1, 0)::BIGINT AS "weight_kg_avg.median",
        (count(*) NOT BETWEEN 50 AND 500)::BIGINT AS "table.row_count",
        (count(*) != (SELECT count(*) FROM {{build_dim_breed}}))::BIGINT AS "table.equal_rowcount"
    FROM (SELECT *, count(*) OVER (PARTITION BY breed_id) AS id_holders FROM {{build_fact_metrics}})
), row_tests AS (
    SELECT measure || rule AS test_id
    FROM (SELECT unnest(['life_span_years', 'weight_kg', 'height_cm']) AS measure),
        (SELECT unnest(['_min.between', '_max.between', '_avg.between', '_avg.ge_min', '_avg.le_max']) AS rule)
), tests AS (
    SELECT test_id, failures FROM counts UNPIVOT (failures FOR test_id IN (COLUMNS(*)))
    UNION ALL
    SELECT test_id, count(value) FROM row_tests LEFT JOIN {{store_fact_failures}} USING (test_id) GROUP BY ALL
)
SELECT test_id, 'error' AS severity, failures, if(failures = 0, 'pass', 'fail') AS status FROM tests
