-- uses: all_trips
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month, pickup_borough) AS trip_share
FROM (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, pickup_borough, service_type, count(*) AS trips
    FROM all_trips
    WHERE year(pickup_datetime) = 2019
    GROUP BY ALL
)
