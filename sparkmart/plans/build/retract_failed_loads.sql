WITH failed AS (
    SELECT load_id FROM load_runs WHERE status = 'error'
), losses AS (
    SELECT id AS breed_id, count(*) AS retracted_rows FROM breed_raw WHERE _dlt_load_id IN (FROM failed) GROUP BY id
), repaired AS (
    WITH breed_raw AS (SELECT * FROM main.breed_raw WHERE _dlt_load_id NOT IN (FROM failed))
    SELECT
        staged.breed_id, _dlt_load_id AS current_load_id, dim.breed_name, family_friendly_score, weight_kg_avg,
        count(bridge.temperament) AS trait_rows
    FROM {{stage_breeds}} AS staged
    JOIN {{build_dim_breed}} AS dim ON dim.breed_id IS NOT DISTINCT FROM staged.breed_id
    JOIN {{build_fact_metrics}} AS facts ON facts.breed_id IS NOT DISTINCT FROM staged.breed_id
    LEFT JOIN {{build_dim_temperaments}} AS bridge ON bridge.breed_id IS NOT DISTINCT FROM staged.breed_id
    GROUP BY ALL
)
SELECT
    losses.*,
    CASE
        WHEN current_load_id IS NULL THEN 'removed' WHEN earlier._dlt_load_id IN (FROM failed) THEN 'reverted'
        ELSE 'kept'
    END AS action,
    current_load_id, repaired.breed_name, family_friendly_score, weight_kg_avg, coalesce(trait_rows, 0) AS trait_rows
FROM losses
JOIN {{stage_breeds}} AS earlier ON earlier.breed_id IS NOT DISTINCT FROM losses.breed_id
LEFT JOIN repaired ON repaired.breed_id IS NOT DISTINCT FROM losses.breed_id
