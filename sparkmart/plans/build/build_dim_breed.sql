SELECT
    breed_id, staged.breed_name, breed_group, bred_for, origin, country_code, description, history,
    family_friendly_score, is_family_friendly, family_friendly_category,
    CASE
        WHEN kg < 10 THEN 'Small (<10kg)' WHEN kg < 25 THEN 'Medium (10-25kg)' WHEN kg < 45 THEN 'Large (25-45kg)'
        ELSE 'Giant (>45kg)'
    END AS weight_class,
    reference_image_id
FROM (SELECT *, (weight_kg_min::HUGEINT + weight_kg_max) / 2 AS kg FROM {{stage_breeds}}) AS staged
LEFT JOIN {{score_breeds}} USING (breed_id)
