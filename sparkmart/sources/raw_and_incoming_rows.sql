-- The raw table together with the incoming records, except those that tie with a stored row.
SELECT * FROM breed_raw
UNION ALL BY NAME
SELECT * EXCLUDE (coat, alt_names, image__url, image__size__width, image__size__height)
FROM {{flat_incoming_rows}} AS incoming
WHERE NOT EXISTS (
    SELECT 1 FROM breed_raw AS stored
    WHERE stored.id IS NOT DISTINCT FROM incoming.id
        AND stored._dlt_load_id = incoming._dlt_load_id AND stored._dlt_id = incoming._dlt_id)
