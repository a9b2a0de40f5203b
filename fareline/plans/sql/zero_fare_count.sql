SELECT count(*) FILTER (fare_amount = 0) AS zero_fare_trips FROM yellow_trips_2024
