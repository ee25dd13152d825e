-- Each breed's different traits.
SELECT DISTINCT breed_id, temperament FROM {{build_dim_temperaments}} WHERE breed_id IS NOT NULL
