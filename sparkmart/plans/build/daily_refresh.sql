WITH breed_raw AS (
    SELECT * FROM main.breed_raw
    UNION ALL BY NAME SELECT * EXCLUDE (response_id, position) FROM {{ingest_responses}}
), sizes AS (
    SELECT 'raw' AS model, count(*) AS row_count FROM breed_raw
    UNION ALL SELECT model, row_count FROM {{rebuild_models}}
)
SELECT
    model AS relation, row_count,
    coalesce(total_tests, 0) AS tests, coalesce(failed, 0) AS failed, coalesce(warnings, 0) AS warnings,
    bool_and(release_allowed) OVER () AS published
FROM sizes LEFT JOIN {{gate_release}} USING (model)
