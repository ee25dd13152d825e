-- The non-empty pieces of the staged comma lists, in title case, decided letter by letter.
WITH lists AS (
    SELECT breed_id, source_column, string_split(text, ',') AS pieces
    FROM (SELECT breed_id, temperament, origin, bred_for FROM {{stage_breeds}})
    UNPIVOT (text FOR source_column IN (temperament, origin, bred_for))
), pieces AS (
    SELECT
        breed_id, source_column, generate_subscripts(pieces, 1) AS place,
        regexp_replace(unnest(pieces), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS piece
    FROM lists
), cased AS (
    SELECT piece, array_to_string(list_transform(range(1, length(piece) + 1), lambda i: if(
        i = 1 OR (regexp_matches(piece[i - 1], '[[:punct:]\pZ\t-\r\x85]') AND piece[i - 1] NOT IN ('''', '`', '=')),
        upper(piece[i]), lower(piece[i]))), '') AS value
    FROM (SELECT DISTINCT piece FROM pieces WHERE piece != '')
)
SELECT breed_id, source_column, place, value FROM pieces JOIN cased USING (piece)
