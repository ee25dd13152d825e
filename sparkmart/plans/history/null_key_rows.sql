SELECT
    _dlt_id, _dlt_load_id, name AS breed_name,
    count(*) AS copies,
    row_number() OVER (ORDER BY (_dlt_load_id, _dlt_id) DESC) = 1 AS survives_staging
FROM {{trimmed_rows}}
WHERE id IS NULL
GROUP BY _dlt_id, _dlt_load_id, name
