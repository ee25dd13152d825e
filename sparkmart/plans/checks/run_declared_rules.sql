WITH staged AS {{stage_breeds}},
cells AS (
    SELECT *
    FROM (SELECT breed_group AS row_group, COLUMNS(*)::VARCHAR FROM staged)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_group))))
), runnable AS (
    SELECT rules.*
    FROM quality_rules AS rules JOIN (DESCRIBE SELECT * FROM {{stage_breeds}}) USING (column_name)
    WHERE kind IN ('not_null', 'unique', 'accepted_values')
        OR (kind, column_type) IN (('between', 'BIGINT'), ('length_between', 'VARCHAR'))
), tested AS (
    SELECT
        rule_id, text, count(*) AS copies,
        if(kind = 'between', try_cast(text AS DOUBLE), length(text)) AS number
    FROM runnable JOIN cells USING (column_name)
    WHERE where_group IS NULL OR where_group = row_group
    GROUP BY ALL
), results AS (
    SELECT rule_id, coalesce(sum(copies), 0)::BIGINT AS checked, coalesce(sum(CASE
        WHEN kind = 'not_null' THEN if(text IS NULL, copies, 0)
        WHEN text IS NULL THEN 0
        WHEN kind = 'unique' THEN if(copies > 1, 1, 0)
        WHEN kind = 'accepted_values' THEN if(list_contains(accepted, text), 0, copies)
        WHEN number < min_value OR number > max_value OR (strictly AND number IN (min_value, max_value)) THEN copies
    END), 0)::BIGINT AS failures
    FROM runnable LEFT JOIN tested USING (rule_id)
    GROUP BY ALL
)
SELECT rule_id, checked, failures, CASE
    WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail'
END AS status
FROM quality_rules LEFT JOIN results USING (rule_id)
