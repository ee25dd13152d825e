-- Each occurrence of the keyword becomes a capital letter, which the lower-cased text can't hold.
WITH matches AS (
    SELECT
        breed_id, keyword, weight,
        regexp_matches(replace(lower(temperament), keyword, 'K'), '(^|[^\pL\p{Nd}])K($|[^\pL\p{Nd}])') AS whole
    FROM {{stage_breeds}} LEFT JOIN {{family_keywords}} ON contains(lower(temperament), keyword)
    WHERE breed_id IS NOT NULL
)
SELECT
    breed_id,
    coalesce(sum(weight), 0)::BIGINT AS substring_score,
    coalesce(sum(weight) FILTER (whole), 0)::BIGINT AS whole_word_score,
    coalesce(list(keyword ORDER BY keyword) FILTER (NOT whole), []) AS lost_keywords,
    [substring_score >= 0, substring_score >= 3, substring_score >= 6]
        != [whole_word_score >= 0, whole_word_score >= 3, whole_word_score >= 6] AS category_changed
FROM matches
GROUP BY breed_id
