-- Every raw row, with its text trimmed of Unicode white space and empty text made null.
SELECT
    id,
    nullif(regexp_replace(
        COLUMNS(* EXCLUDE (id, _dlt_load_id, _dlt_id)), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
    _dlt_load_id,
    _dlt_id
FROM breed_raw
