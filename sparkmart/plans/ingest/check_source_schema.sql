WITH flat AS (
    SELECT
        * EXCLUDE (weight, height, coat, image, alt_names, _dlt_load_id, _dlt_id),
        weight.imperial AS weight__imperial, weight.metric AS weight__metric,
        height.imperial AS height__imperial, height.metric AS height__metric,
        coat, image.url AS image__url, image.size.width AS image__size__width, image.size.height AS image__size__height,
        alt_names, _dlt_load_id, _dlt_id
    FROM breed_incoming
), sides AS (
    SELECT side, column_name, position::INTEGER AS position,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>' ELSE lower(column_type) END
            AS type
    FROM (
        SELECT 'stored' AS side, row_number() OVER () AS position, * FROM (DESCRIBE breed_raw)
        UNION ALL SELECT 'incoming', row_number() OVER (), * FROM (DESCRIBE SELECT * FROM flat))
), filled AS (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM flat) UNPIVOT (incoming_filled FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    min(position) FILTER (side = 'stored') AS stored_position,
    min(position) FILTER (side = 'incoming') AS incoming_position,
    min(type) FILTER (side = 'stored') AS stored_type,
    min(type) FILTER (side = 'incoming') AS incoming_type,
    CASE
        WHEN stored_type IS NULL THEN 'new'
        WHEN incoming_type IS NULL THEN 'missing'
        WHEN stored_type != incoming_type THEN 'type_differs'
        WHEN stored_position != incoming_position THEN 'moved'
        ELSE 'same'
    END AS verdict,
    incoming_filled
FROM sides LEFT JOIN filled USING (column_name)
GROUP BY column_name, incoming_filled
