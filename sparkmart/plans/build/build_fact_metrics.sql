SELECT
    breed_id,
    life_span_years_min, life_span_years_max,
    (life_span_years_min::HUGEINT + life_span_years_max) / 2 AS life_span_years_avg,
    weight_kg_min, weight_kg_max, (weight_kg_min::HUGEINT + weight_kg_max) / 2 AS weight_kg_avg,
    height_cm_min, height_cm_max, (height_cm_min::HUGEINT + height_cm_max) / 2 AS height_cm_avg
FROM {{stage_breeds}}
