-- uses: fact_trips
SELECT check_name, failing_rows, failing_rows = 0 AS passed
FROM (
    SELECT
        count(*) FILTER (sharing_id > 1) AS tripid_unique,
        count(*) - count(vendorid) AS vendorid_present,
        count(*) - count(dropoff_datetime - pickup_datetime) AS times_present,
        count(*) FILTER (pickup_datetime > dropoff_datetime) AS times_ordered,
        count(*) FILTER (payment_type NOT BETWEEN 1 AND 6) AS payment_type_accepted
    FROM (SELECT *, count(*) OVER (PARTITION BY tripid) AS sharing_id FROM fact_trips)
)
UNPIVOT (failing_rows FOR check_name IN (COLUMNS(*)))
