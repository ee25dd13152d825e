SELECT
    breed_id, breed_group, kg AS weight_kg_avg, life AS life_span_years_avg,
    if(kg IS NULL, NULL, rank() OVER (ORDER BY kg DESC NULLS LAST)) AS weight_rank,
    if(life IS NULL, NULL, rank() OVER (ORDER BY life DESC NULLS LAST)) AS life_span_rank,
    if(kg IS NULL, NULL, rank() OVER (PARTITION BY breed_group ORDER BY kg DESC NULLS LAST)) AS group_weight_rank,
    if(life IS NULL, NULL, rank() OVER (PARTITION BY breed_group ORDER BY life DESC NULLS LAST)) AS group_life_span_rank
FROM (SELECT breed_id, breed_group, weight_kg_avg AS kg, life_span_years_avg AS life FROM {{breed_profiles}})
