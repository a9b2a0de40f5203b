SELECT vendorid
FROM yellow_trips_2024
WHERE tpep_dropoff_datetime >= TIMESTAMP '2024-03-01 00:00:00'
    AND tpep_dropoff_datetime <= TIMESTAMP '2024-03-15 00:00:00'
GROUP BY vendorid
