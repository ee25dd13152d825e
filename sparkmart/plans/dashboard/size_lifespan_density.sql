SELECT
    floor(weight_kg_avg / 5) * 5 AS weight_from,
    floor(life_span_years_avg) AS life_span_from,
    count(*) AS breeds,
    count(*) FILTER (family_friendly_score >= 6) AS highly_friendly,
    avg(family_friendly_score) AS mean_score
FROM {{breed_profiles}}
WHERE weight_kg_avg IS NOT NULL AND life_span_years_avg IS NOT NULL
GROUP BY ALL
