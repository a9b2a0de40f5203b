-- uses: fhv_route_p90
SELECT * EXCLUDE (pickup_zone, dropoff_zone),
    (rank() OVER (PARTITION BY year, month, pulocationid ORDER BY p90 DESC))::INT AS place
FROM fhv_route_p90
QUALIFY place <= 3
