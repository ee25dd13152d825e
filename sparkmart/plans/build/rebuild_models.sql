WITH keys AS (
    SELECT 'staging' AS name, breed_id FROM {{stage_breeds}}
    UNION ALL SELECT 'scores', breed_id FROM {{score_breeds}}
    UNION ALL SELECT 'dim_breed', breed_id FROM {{build_dim_breed}}
    UNION ALL SELECT 'fact_breed_metrics', breed_id FROM {{build_fact_metrics}}
    UNION ALL SELECT 'dim_temperaments', breed_id FROM {{build_dim_temperaments}}
)
SELECT
    model, layer, "materialized", column_count,
    count(name) AS row_count, count(DISTINCT breed_id) AS breeds, count(name) - count(breed_id) AS null_key_rows
FROM (VALUES
    ('staging', 'staging', 'view', 23),
    ('scores', 'intermediate', 'view', 8),
    ('dim_breed', 'marts', 'table', 13),
    ('fact_breed_metrics', 'marts', 'table', 10),
    ('dim_temperaments', 'marts', 'table', 2)
) AS models(model, layer, "materialized", column_count)
LEFT JOIN keys ON name = model
GROUP BY ALL
