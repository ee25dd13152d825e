SELECT * EXCLUDE (archived_at) FROM {{archived_rows}}
QUALIFY row_number() OVER (PARTITION BY _dlt_id ORDER BY archived_at DESC, response_id DESC, position DESC) = 1
