-- The results of all data tests.
SELECT 'staging' AS model, * FROM {{validate_staging}}
UNION ALL SELECT 'scores', * FROM {{validate_scores}}
UNION ALL SELECT 'dim_breed', * FROM {{validate_dim_breed}}
UNION ALL SELECT 'fact_breed_metrics', * FROM {{validate_fact_metrics}}
UNION ALL SELECT 'dim_temperaments', * FROM {{validate_dim_temperaments}}
