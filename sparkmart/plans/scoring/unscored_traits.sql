SELECT
    traits.temperament,
    count(*) AS breeds,
    avg(family_friendly_score) AS mean_score,
    count(*) FILTER (positive_score = 0 AND negative_score = 0) AS unmatched_breeds
FROM {{breed_traits}} AS traits JOIN {{score_breeds}} USING (breed_id)
WHERE NOT EXISTS (SELECT 1 FROM {{family_keywords}} WHERE contains(lower(traits.temperament), keyword))
GROUP BY ALL
