WITH measures AS (
    SELECT
        breed_id, _dlt_load_id,
        unnest(['life_span_years', 'weight_kg', 'height_cm']) AS measure,
        unnest([life_span_raw, weight_metric_raw, height_metric_raw]) AS source_text,
        unnest([life_span_years_min, weight_kg_min, height_cm_min])::DOUBLE AS low,
        unnest([life_span_years_max, weight_kg_max, height_cm_max])::DOUBLE AS high
    FROM {{stage_breeds}}
), verdicts AS (
    SELECT
        *,
        CASE part WHEN 'min' THEN low WHEN 'max' THEN high ELSE (low + high) / 2 END AS value,
        unnest(['between', 'ge_min', 'le_max']) AS rule,
        unnest([value NOT BETWEEN lowest AND highest, part = 'avg' AND value < low, part = 'avg' AND value > high])
            AS broken
    FROM measures JOIN (VALUES
        ('life_span_years', 'min', 1, 25), ('life_span_years', 'max', 1, 30), ('life_span_years', 'avg', 1, 30),
        ('weight_kg', 'min', 0.5, 100), ('weight_kg', 'max', 1, 120), ('weight_kg', 'avg', 0.5, 120),
        ('height_cm', 'min', 10, 100), ('height_cm', 'max', 15, 120), ('height_cm', 'avg', 10, 120)
    ) AS plausible(measure, part, lowest, highest) USING (measure)
)
SELECT measure || '_' || part || '.' || rule AS test_id, breed_id, value, source_text, _dlt_load_id
FROM verdicts
WHERE broken
