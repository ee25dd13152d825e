WITH entries AS (
    SELECT lexicon, weight, lower(regexp_replace(trait, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS keyword
    FROM trait_weights
), breeds AS (
    SELECT breed_id, lower(temperament) AS lowered FROM {{stage_breeds}} WHERE breed_id IS NOT NULL
)
SELECT
    breed_id, lexicon,
    count(points) AS matches,
    sum(greatest(points, 0))::BIGINT AS positive_score,
    sum(least(points, 0))::BIGINT AS negative_score,
    positive_score + negative_score AS net_score
FROM (SELECT *, if(keyword != '' AND contains(lowered, keyword), weight, NULL) AS points FROM breeds, entries)
GROUP BY breed_id, lexicon
