SELECT * FROM {{parsed_rows}}
QUALIFY row_number() OVER (PARTITION BY breed_id ORDER BY (_dlt_load_id, _dlt_id) DESC) = 1
