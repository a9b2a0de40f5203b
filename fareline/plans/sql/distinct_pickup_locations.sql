SELECT count(DISTINCT pulocationid) AS pickup_locations FROM yellow_trips_2024
