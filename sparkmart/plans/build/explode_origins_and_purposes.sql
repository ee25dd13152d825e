SELECT
    breed_id, source_column,
    (row_number() OVER (PARTITION BY breed_id, source_column ORDER BY place))::INTEGER AS position,
    value
FROM {{list_pieces}}
WHERE source_column != 'temperament' AND breed_id IS NOT NULL
