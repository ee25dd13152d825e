-- Each step extends the frequent sets of one size by every greater trait of the breeds that have them.
WITH RECURSIVE listed AS (
    SELECT *, count(DISTINCT breed_id) OVER () AS total FROM {{breed_traits}}
), holders AS (
    SELECT DISTINCT breed_id, total, []::VARCHAR[] AS traits FROM listed
    UNION ALL
    SELECT breed_id, listed.total, list_append(traits, temperament)
    FROM holders JOIN listed USING (breed_id)
    WHERE temperament > coalesce(traits[-1], '')
    QUALIFY 100 * count(*) OVER (PARTITION BY traits, temperament) >= greatest(1000, listed.total)
)
SELECT traits, len(traits)::INTEGER AS size, count(*) AS breeds, count(*) / total AS support
FROM holders
WHERE len(traits) > 0
GROUP BY traits, total
