SELECT breed_id, breed_name, life_span_years_avg, weight_kg_avg, family_friendly_score, family_friendly_category
FROM {{breed_profiles}}
WHERE life_span_years_avg BETWEEN 10 AND 15 AND weight_kg_avg BETWEEN 10 AND 35
