SELECT metric, floor(value / width) * width AS bucket_start, count(*) AS breeds
FROM (
    SELECT
        unnest(['life_span_years_avg', 'weight_kg_avg', 'height_cm_avg']) AS metric,
        unnest([life_span_years_avg, weight_kg_avg, height_cm_avg]) AS value,
        unnest([1, 5, 5]) AS width
    FROM {{breed_profiles}}
)
GROUP BY ALL
