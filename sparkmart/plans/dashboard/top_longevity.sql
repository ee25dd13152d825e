SELECT
    (row_number() OVER (ORDER BY life_span_years_avg DESC, breed_id))::INTEGER AS place,
    breed_id, breed_name, life_span_years_avg, weight_kg_avg, weight_class
FROM {{breed_profiles}}
WHERE life_span_years_avg IS NOT NULL
QUALIFY place <= 10
