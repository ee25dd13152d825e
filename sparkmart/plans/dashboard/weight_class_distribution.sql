SELECT
    weight_class,
    count(*) AS breeds,
    count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (is_family_friendly) AS friendly_breeds,
    count(*) - count(weight_kg_avg) AS unknown_weight
FROM {{breed_profiles}}
GROUP BY weight_class
