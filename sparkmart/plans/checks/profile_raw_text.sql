WITH cells AS (
    SELECT *, nullif(regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS cleaned
    FROM (SELECT * EXCLUDE (id, _dlt_load_id, _dlt_id) FROM breed_raw)
    UNPIVOT INCLUDE NULLS (raw FOR source IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(source) - count(raw) AS null_rows,
    count(raw) - count(cleaned) AS blank_rows,
    count(*) FILTER (cleaned != raw) AS padded_rows,
    count(*) FILTER (cleaned = raw) AS clean_rows,
    count(DISTINCT cleaned) AS distinct_values,
    max(length(cleaned)) AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (id, _dlt_load_id, _dlt_id) FROM breed_raw) LEFT JOIN cells ON source = column_name
GROUP BY ALL
