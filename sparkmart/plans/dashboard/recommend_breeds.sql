SELECT
    breed_id, breed_name, family_friendly_score, weight_kg_avg, life_span_years_avg,
    row_number() OVER (ORDER BY family_friendly_score DESC, life_span_years_avg DESC NULLS LAST, breed_id) AS place
FROM {{breed_profiles}}
WHERE weight_kg_avg >= 10 AND weight_kg_avg < 25 AND family_friendly_score >= 6
