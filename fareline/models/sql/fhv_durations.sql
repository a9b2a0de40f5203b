-- uses: dim_fhv_trips
SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS duration_seconds FROM dim_fhv_trips
