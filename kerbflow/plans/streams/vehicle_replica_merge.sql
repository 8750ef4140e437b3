SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC) = 1
