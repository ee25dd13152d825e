WITH registrations AS (SELECT unnest(registrations) AS value FROM breed_profiles),
varieties AS (SELECT unnest(value.varieties) AS value FROM registrations),
lists AS (
    SELECT '' AS suffix, 1 AS elements, false AS is_child FROM breed_profiles
    UNION ALL SELECT '__alt_names', len(alt_names), true FROM breed_profiles
    UNION ALL SELECT '__care__screenings', len(care.screenings), true FROM breed_profiles
    UNION ALL SELECT '__registrations', len(registrations), true FROM breed_profiles
    UNION ALL SELECT '__registrations__value__varieties', len(value.varieties), true FROM registrations
    UNION ALL SELECT '__registrations__value__varieties__value__colors', len(value.colors), true FROM varieties
)
SELECT
    'profiles' || suffix AS table_name,
    coalesce(sum(elements), 0)::BIGINT AS row_count,
    count(*) FILTER (is_child AND elements > 0) AS parents
FROM (VALUES
    (''), ('__alt_names'), ('__care__screenings'), ('__registrations'), ('__registrations__value__varieties'),
    ('__registrations__value__varieties__value__colors')
) AS names(suffix)
LEFT JOIN lists USING (suffix)
GROUP BY suffix
