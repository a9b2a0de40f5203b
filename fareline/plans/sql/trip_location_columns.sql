SELECT pulocationid, dolocationid FROM yellow_trips_2024
