WITH RECURSIVE nodes AS (
    SELECT response_id, position, load_id, NULL::VARCHAR AS field_path, record AS value FROM {{response_records}}
    UNION ALL
    SELECT
        response_id, position, load_id,
        concat_ws('__', field_path, unnest(json_keys(value))), unnest(json_extract(value, '$.*'))
    FROM nodes
    WHERE json_type(value) = 'OBJECT'
)
SELECT
    field_path,
    CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        ELSE 'number' END AS json_type,
    count(DISTINCT (response_id, position)) AS records,
    min(load_id) AS first_load_id,
    max(load_id) AS last_load_id,
    field_path IN (SELECT column_name FROM (DESCRIBE breed_raw)) AS declared
FROM nodes
WHERE json_type(value) NOT IN ('OBJECT', 'NULL')
GROUP BY 1, 2
