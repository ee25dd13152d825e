-- The dimension joined with the facts, which leaves out the row without an id.
SELECT * FROM {{build_dim_breed}} JOIN {{build_fact_metrics}} USING (breed_id)
