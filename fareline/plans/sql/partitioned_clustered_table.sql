SELECT tpep_dropoff_datetime::DATE AS dropoff_date, vendorid, count(*) AS row_count FROM yellow_trips_2024 GROUP BY ALL
