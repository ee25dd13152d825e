SELECT breed_id, value AS temperament FROM {{list_pieces}} WHERE source_column = 'temperament'
