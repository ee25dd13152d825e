WITH ranges AS (
    SELECT
        unnest(['life_span', 'weight__metric', 'height__metric']) AS source_column,
        unnest([life_span_raw, weight_metric_raw, height_metric_raw]) AS text,
        unnest([life_span_years_min, weight_kg_min, height_cm_min]) AS low,
        unnest([life_span_years_max, weight_kg_max, height_cm_max]) AS high
    FROM {{parsed_rows}}
)
SELECT
    source_column,
    regexp_replace(text, '[0-9]+', '9', 'g') AS shape,
    count(*) AS row_count,
    min(text) AS example,
    count(*) - count(low) AS min_null,
    count(*) - count(high) AS max_null,
    count(*) FILTER (low > high) AS reversed
FROM ranges
WHERE text IS NOT NULL
GROUP BY ALL
