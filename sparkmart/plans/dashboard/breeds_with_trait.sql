SELECT breed_id, breed_name, breed_group, count(*) - 1 AS other_traits
FROM {{breed_traits}} JOIN {{build_dim_breed}} USING (breed_id)
GROUP BY ALL
HAVING bool_or(temperament = 'Friendly')
