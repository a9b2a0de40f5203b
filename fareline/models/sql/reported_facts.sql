-- The facts of the reported years, with their calendar fields and duration.
-- uses: fact_trips
SELECT
    *, year(pickup_datetime)::INT AS year, quarter(pickup_datetime)::INT AS quarter,
    month(pickup_datetime)::INT AS month,
    date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    date_diff('second', pickup_datetime, dropoff_datetime) AS duration_seconds
FROM fact_trips
WHERE year(pickup_datetime) IN (2019, 2020)
