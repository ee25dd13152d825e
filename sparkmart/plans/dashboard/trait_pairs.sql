WITH traits AS (SELECT *, count(*) OVER (PARTITION BY temperament) AS holders FROM {{breed_traits}})
SELECT
    a.temperament AS trait_a, b.temperament AS trait_b,
    count(*) AS breeds, a.holders AS breeds_a, b.holders AS breeds_b,
    count(*) * (SELECT count(DISTINCT breed_id) FROM traits) / (a.holders * b.holders) AS lift
FROM traits AS a JOIN traits AS b ON a.breed_id = b.breed_id AND a.temperament < b.temperament
GROUP BY trait_a, trait_b, a.holders, b.holders
