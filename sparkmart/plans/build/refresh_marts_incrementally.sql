WITH rebuilt AS (
    WITH breed_raw AS {{raw_and_incoming_rows}}
    SELECT
        breed_id, breed_name, family_friendly_score, weight_class, life_span_years_avg, weight_kg_avg,
        coalesce(list(temperament ORDER BY temperament) FILTER (temperament IS NOT NULL), []) AS traits
    FROM {{breed_profiles}} LEFT JOIN {{build_dim_temperaments}} USING (breed_id)
    GROUP BY ALL
)
SELECT rebuilt.*, action != 'kept' AS refreshed FROM rebuilt JOIN {{merge_new_loads}} USING (breed_id)
