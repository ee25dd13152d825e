SELECT * FROM breed_raw QUALIFY rank() OVER (ORDER BY _dlt_load_id DESC) = 1
