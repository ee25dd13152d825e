WITH moves AS (
    SELECT
        unnest(['family_friendly_category', 'weight_class']) AS attribute,
        unnest([earlier.family_friendly_category, earlier.weight_class]) AS old_value,
        unnest([later.family_friendly_category, later.weight_class]) AS new_value
    FROM (WITH breed_raw AS {{raw_and_incoming_rows}} SELECT * FROM {{breed_profiles}}) AS later
    LEFT JOIN {{breed_profiles}} AS earlier USING (breed_id)
)
SELECT attribute, old_value, new_value, count(*) AS breeds FROM moves GROUP BY ALL
