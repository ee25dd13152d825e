WITH traits AS (
    SELECT
        breed_id,
        bool_or(length(temperament) NOT BETWEEN 2 AND 50) AS has_bad_trait,
        count(*) > count(DISTINCT temperament) AS has_repeat
    FROM {{build_dim_temperaments}}
    GROUP BY ALL
), outliers AS (
    SELECT DISTINCT breed_id, true AS is_outlier FROM {{store_fact_failures}} WHERE test_id LIKE '%.between'
), judged AS (
    SELECT staged.breed_id, breed_name, list_filter([
        if(staged.breed_id IS NULL, 'null_id', NULL),
        if(length(breed_name) BETWEEN 2 AND 100, NULL, 'bad_name'),
        if(count(breed_name) OVER (PARTITION BY breed_name) > 1, 'duplicate_name', NULL),
        if(is_outlier, 'out_of_range', NULL),
        if(life_span_years_min > life_span_years_max OR weight_kg_min > weight_kg_max OR height_cm_min > height_cm_max,
            'reversed_range', NULL),
        if(length(temperament) > 500 OR has_bad_trait, 'bad_temperament', NULL),
        if(has_repeat, 'repeated_trait', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM {{stage_breeds}} AS staged
    LEFT JOIN traits ON traits.breed_id IS NOT DISTINCT FROM staged.breed_id
    LEFT JOIN outliers ON outliers.breed_id IS NOT DISTINCT FROM staged.breed_id
)
SELECT *, len(reasons) = 0 AS published FROM judged
