SELECT
    breed_id, breed_name, breed_group, origin, family_friendly_score, family_friendly_category, weight_class,
    life_span_years_avg, weight_kg_avg, height_cm_avg,
    coalesce(list(temperament ORDER BY temperament) FILTER (temperament IS NOT NULL), []) AS traits
FROM {{breed_profiles}} LEFT JOIN {{breed_traits}} USING (breed_id)
GROUP BY ALL
