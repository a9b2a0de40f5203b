SELECT count(*) AS row_count FROM yellow_trips_2024
