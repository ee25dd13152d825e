WITH RECURSIVE names AS (
    SELECT DISTINCT id, lower(name) AS name
    FROM {{trimmed_rows}}
    WHERE id IS NOT NULL AND length(name) >= 2 AND lower(name) NOT IN ('unknown', 'unnamed cross')
), reached AS (
    SELECT id AS breed_id, id FROM breed_raw WHERE id IS NOT NULL
    UNION
    SELECT breed_id, other.id FROM reached JOIN names AS own USING (id) JOIN names AS other USING (name)
)
SELECT breed_id, min(id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
