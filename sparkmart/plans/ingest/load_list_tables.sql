SELECT *, concat_ws('/', parent_id, 'alt_names', position) AS row_id
FROM (
    SELECT parent_id, (generate_subscripts(alt_names, 1) - 1)::INTEGER AS position, unnest(alt_names) AS value
    FROM (SELECT _dlt_id || '#' || row_number() OVER (PARTITION BY _dlt_id) AS parent_id, alt_names FROM breed_incoming)
)
