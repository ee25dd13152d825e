WITH split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), words AS (
    SELECT id, is_item, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM words
), windows AS (
    SELECT id, is_item, place, size, array_to_string(next[:size], ' ') AS passage
    FROM ahead JOIN sizes ON size <= len(next) AND (NOT is_item OR size = least(n_words, 10))
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
