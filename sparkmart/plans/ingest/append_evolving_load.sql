SELECT * EXCLUDE (alt_names), alt_names
FROM (SELECT * FROM breed_raw UNION ALL BY NAME SELECT * FROM {{flat_incoming_rows}})
