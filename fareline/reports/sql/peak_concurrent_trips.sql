-- One running sum over all time per service, read at every change and at each midnight that a trip can span.
-- uses: fact_trips
WITH changes AS (
    SELECT
        service_type,
        unnest([pickup_datetime, dropoff_datetime, dropoff_datetime::DATE::TIMESTAMP]) AS moment,
        unnest([1, -1, 0]) AS change
    FROM fact_trips
    WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS
),
levels AS (
    SELECT service_type, moment, sum(change) OVER (PARTITION BY service_type ORDER BY moment) AS under_way FROM changes
)
SELECT service_type, moment::DATE AS trip_date, under_way::BIGINT AS peak_trips, moment AS peak_at
FROM levels
WHERE under_way > 0 AND year(moment) IN (2019, 2020)
QUALIFY row_number() OVER (PARTITION BY service_type, moment::DATE ORDER BY under_way DESC, moment) = 1
