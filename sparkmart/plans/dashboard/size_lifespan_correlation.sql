SELECT
    if(grouping(breed_group) = 1, 'all', 'group') AS scope,
    breed_group,
    count(*) AS breeds,
    if(min(kg) < max(kg) AND min(life) < max(life), corr(life, kg), NULL) AS correlation,
    if(min(kg) < max(kg), regr_slope(life, kg), NULL) AS slope
FROM (SELECT breed_group, weight_kg_avg AS kg, life_span_years_avg AS life FROM {{breed_profiles}})
WHERE kg BETWEEN 0.5 AND 120 AND life BETWEEN 1 AND 30
GROUP BY ROLLUP (breed_group)
