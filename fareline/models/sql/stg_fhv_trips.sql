SELECT * EXCLUDE (file_month) FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
