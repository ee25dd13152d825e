-- The incoming records with their structs flattened.
SELECT
    * EXCLUDE (weight, height, image),
    weight.imperial AS weight__imperial, weight.metric AS weight__metric,
    height.imperial AS height__imperial, height.metric AS height__metric,
    image.url AS image__url, image.size.width AS image__size__width, image.size.height AS image__size__height
FROM breed_incoming
