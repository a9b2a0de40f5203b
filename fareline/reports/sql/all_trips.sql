-- Cab and for-hire trips together.
-- uses: fact_trips, dim_fhv_trips
SELECT service_type, pickup_locationid, dropoff_locationid, pickup_borough, pickup_datetime, dropoff_datetime
FROM fact_trips
UNION ALL
SELECT 'FHV', pulocationid, dolocationid, pickup_borough, pickup_datetime, dropoff_datetime FROM dim_fhv_trips
