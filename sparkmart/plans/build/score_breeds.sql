WITH points AS (
    SELECT
        breed_id, breed_name, temperament,
        sum(greatest(weight, 0))::BIGINT AS positive_score,
        sum(least(weight, 0))::BIGINT AS negative_score,
        coalesce(sum(weight), 0)::BIGINT AS score
    FROM {{stage_breeds}}
    LEFT JOIN {{family_keywords}} ON breed_id IS NOT NULL AND contains(lower(temperament), keyword)
    GROUP BY ALL
)
SELECT
    * RENAME (score AS family_friendly_score),
    score >= 3 AS is_family_friendly,
    ['less_suitable', 'moderately_suitable', 'family_friendly', 'highly_family_friendly'][
        1 + (score >= 0)::INTEGER + (score >= 3)::INTEGER + (score >= 6)::INTEGER] AS family_friendly_category
FROM points
