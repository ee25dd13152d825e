SELECT
    temperament,
    count(*) AS breeds,
    count(*) FILTER (is_family_friendly) AS friendly_breeds,
    rank() OVER (ORDER BY friendly_breeds DESC) AS friendly_rank
FROM {{breed_traits}} JOIN {{build_dim_breed}} USING (breed_id)
GROUP BY temperament
