WITH breed_raw AS (
    SELECT * FROM main.breed_raw
    WHERE _dlt_load_id IN (SELECT load_id FROM load_runs WHERE status = 'success' AND finished_at < '2025-03-01')
)
SELECT * FROM {{stage_breeds}}
