WITH candidates AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (id, _dlt_load_id, _dlt_id))) AS content
    FROM breed_raw
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, _dlt_load_id ORDER BY _dlt_id DESC) = 1
)
SELECT * EXCLUDE (content)
FROM candidates
WINDOW by_load AS (PARTITION BY id ORDER BY _dlt_load_id)
QUALIFY content IS DISTINCT FROM lag(content) OVER by_load OR lead(_dlt_id) OVER by_load IS NULL
UNION ALL
SELECT DISTINCT * FROM breed_raw WHERE id IS NULL
