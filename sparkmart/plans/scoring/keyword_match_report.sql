SELECT
    keyword, weight,
    count(breed_id) AS breeds,
    count(breed_id) FILTER (is_family_friendly) AS friendly_breeds,
    count(breed_id) FILTER (is_family_friendly != (family_friendly_score - weight >= 3)) AS decisive_breeds
FROM {{family_keywords}} LEFT JOIN {{score_breeds}} ON contains(lower(temperament), keyword)
GROUP BY ALL
