-- uses: stg_fhv_trips, known_zones
WITH named_zones AS (SELECT locationid, borough, coalesce(zone, 'MISSING') FROM known_zones)
SELECT *, year(pickup_datetime)::INT AS year, month(pickup_datetime)::INT AS month,
    quarter(pickup_datetime)::INT AS quarter
FROM stg_fhv_trips
JOIN named_zones origin (pulocationid, pickup_borough, pickup_zone) USING (pulocationid)
JOIN named_zones destination (dolocationid, dropoff_borough, dropoff_zone) USING (dolocationid)
