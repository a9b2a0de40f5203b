-- uses: ranked_cab_rows, known_zones
SELECT
    tripid, vendorid, service_type, ratecodeid,
    pickup_locationid, pickup_borough, pickup_zone, dropoff_locationid, dropoff_borough, dropoff_zone,
    trip.* EXCLUDE (
        tripid, vendorid, service_type, ratecodeid, pickup_locationid, dropoff_locationid, file_month, copy_no
    )
FROM ranked_cab_rows trip
JOIN known_zones origin (pickup_locationid, pickup_borough, pickup_zone) USING (pickup_locationid)
JOIN known_zones destination (dropoff_locationid, dropoff_borough, dropoff_zone) USING (dropoff_locationid)
WHERE copy_no = 1
