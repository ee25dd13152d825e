SELECT breed_id, breed_name, breed_group, family_friendly_score, weight_class
FROM {{breed_profiles}}
ORDER BY breed_id
LIMIT 10
