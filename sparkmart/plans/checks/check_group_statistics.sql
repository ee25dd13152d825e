SELECT
    breed_group,
    count(*) AS breeds,
    avg(life_span_years_avg) AS mean_life_span,
    median(weight_kg_avg) AS median_weight,
    if(mean_life_span NOT BETWEEN 8 AND 18, 'fail', 'pass') AS mean_status,
    if(median_weight NOT BETWEEN 5 AND 50, 'fail', 'pass') AS median_status
FROM {{breed_profiles}}
GROUP BY breed_group
