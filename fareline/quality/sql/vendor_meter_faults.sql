-- uses: converted_cab_rows
SELECT
    feed, file_month, vendorid, count(*) AS records,
    count(*) FILTER (is_reset) AS clock_reset,
    count(*) FILTER (seconds < 1) AS no_duration,
    count(*) FILTER (seconds > 43200) AS left_running,
    count(*) FILTER (stood_still) AS no_distance,
    count(*) FILTER (flew) AS too_fast,
    count(*) FILTER (is_reset OR seconds NOT BETWEEN 1 AND 43200 OR stood_still OR flew) AS faulty
FROM (
    SELECT
        feed, file_month, vendorid,
        date_diff('second', pickup_datetime, dropoff_datetime) AS seconds,
        pickup_datetime = date_trunc('month', pickup_datetime) AS is_reset,
        trip_distance <= 0 AND fare_amount > 0 AS stood_still,
        seconds > 0 AND trip_distance::DOUBLE * 3600 > seconds * 100 AS flew
    FROM converted_cab_rows
)
GROUP BY feed, file_month, vendorid
