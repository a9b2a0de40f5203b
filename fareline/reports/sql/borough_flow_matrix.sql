-- uses: reported_facts
SELECT
    service_type, year, pickup_borough, dropoff_borough, count(*) AS trips, sum(total_amount) AS revenue,
    sum(fare_amount) FILTER (fare_amount > 0 AND trip_distance > 0)
        / sum(trip_distance) FILTER (fare_amount > 0 AND trip_distance > 0) AS fare_per_mile
FROM reported_facts
GROUP BY ALL
