WITH texts AS (
    SELECT
        breed_id,
        unnest(['weight', 'height']) AS measure,
        unnest([weight_metric_raw, height_metric_raw]) AS metric,
        unnest([weight_imperial_raw, height_imperial_raw]) AS imperial
    FROM {{stage_breeds}}
    WHERE breed_id IS NOT NULL
), midpoints AS (
    SELECT breed_id, measure, if(
        regexp_full_match(COLUMNS('metric|imperial'), '[0-9]+(\.[0-9]+)?( *[-–] *[0-9]+(\.[0-9]+)?)?'),
        list_avg(regexp_extract_all(COLUMNS('metric|imperial'), '[0-9]+(\.[0-9]+)?')::DOUBLE[]), NULL)
    FROM texts
)
SELECT
    breed_id, measure,
    metric AS metric_mid,
    imperial * if(measure = 'weight', 0.45359237, 2.54) AS converted_mid,
    converted_mid / nullif(metric_mid, 0) AS ratio
FROM midpoints
