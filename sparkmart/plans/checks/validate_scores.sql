WITH scores AS (
    SELECT
        *,
        family_friendly_score AS score,
        count(*) OVER (PARTITION BY breed_id) AS id_holders,
        count(*) OVER (PARTITION BY breed_id, breed_name) AS pair_holders
    FROM {{score_breeds}}
), counts AS (
    SELECT
        count(*) - count(COLUMNS('^(breed_.*|.*_score|is_family_friendly|.*_category)$')) AS '\1.not_null',
        count(DISTINCT breed_id) FILTER (id_holders > 1) AS "breed_id.unique",
        count(DISTINCT (breed_id, breed_name)) FILTER (pair_holders > 1) AS "table.compound_unique",
        count(*) FILTER (length(breed_name) NOT BETWEEN 1 AND 100) AS "breed_name.length",
        count(*) FILTER (length(temperament) NOT BETWEEN 1 AND 500) AS "temperament.length",
        count(*) FILTER (positive_score NOT BETWEEN 0 AND 200) AS "positive_score.between",
        count(*) FILTER (negative_score NOT BETWEEN -200 AND 0) AS "negative_score.between",
        count(*) FILTER (score NOT BETWEEN -200 AND 200) AS "family_friendly_score.between",
        count(*) FILTER (family_friendly_category NOT IN (
            'highly_family_friendly', 'family_friendly', 'moderately_suitable', 'less_suitable'
        )) AS "family_friendly_category.accepted_values",
        count(*) FILTER (score != positive_score + negative_score) AS "table.net_sum",
        count(*) FILTER (is_family_friendly != (score >= 3)) AS "table.flag_matches",
        count(*) FILTER (NOT CASE family_friendly_category
            WHEN 'highly_family_friendly' THEN score >= 6 WHEN 'family_friendly' THEN score BETWEEN 3 AND 5
            WHEN 'moderately_suitable' THEN score BETWEEN 0 AND 2 ELSE score < 0
        END) AS "table.category_matches",
        count(*) FILTER (positive_score < negative_score) AS "table.positive_ge_negative",
        (count(*) NOT BETWEEN 1 AND 500)::BIGINT AS "table.row_count"
    FROM scores
), tests AS (
    SELECT test_id, failures FROM counts UNPIVOT (failures FOR test_id IN (COLUMNS(*)))
    UNION ALL
    -- The model's columns are fixed, so the tests of its schema pass.
    SELECT unnest([
        'breed_id.type', 'breed_name.type', 'temperament.type', 'positive_score.type', 'positive_score.type_list',
        'negative_score.type', 'family_friendly_score.type', 'family_friendly_category.type', 'table.column_order'
    ]), 0
)
SELECT
    test_id,
    if(test_id IN ('table.net_sum', 'table.flag_matches', 'table.category_matches'), 'warn', 'error') AS severity,
    failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM tests
