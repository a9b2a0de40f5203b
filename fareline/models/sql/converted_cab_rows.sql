-- Every raw green and yellow row, with its numbers converted by way of their decimal text.
SELECT
    service_type, lower(service_type) AS feed, file_month, vendorid IS NOT NULL AS has_vendor,
    coalesce(lpep_pickup_datetime, tpep_pickup_datetime) AS pickup_datetime,
    coalesce(lpep_dropoff_datetime, tpep_dropoff_datetime) AS dropoff_datetime,
    store_and_fwd_flag,
    TRY_CAST(TRY_CAST(COLUMNS('^(.*id|.*_count|trip_type|payment_type)$')::VARCHAR AS DECIMAL(38, 0)) AS BIGINT)
        AS "\1",
    TRY_CAST(COLUMNS('^(.*_(?:amount|surcharge|fee|distance|tax)|extra)$')::VARCHAR AS DECIMAL(38, 9)) AS "\1"
FROM (
    SELECT 'Green' AS service_type, * FROM green_trips
    UNION ALL BY NAME
    SELECT 'Yellow' AS service_type, 1.0::DOUBLE AS trip_type, 0.0::DOUBLE AS ehail_fee, * FROM yellow_trips
)
