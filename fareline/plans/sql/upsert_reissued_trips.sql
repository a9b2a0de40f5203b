-- Of each trip, the row that staging prefers within the highest issue that has the trip.
-- uses: yellow_editions, payment_labels
WITH converted AS (
    SELECT
        issue_no, store_and_fwd_flag,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        TRY_CAST(TRY_CAST(COLUMNS('^(.*id|.*_count|.*_type)$')::VARCHAR AS DECIMAL(38, 0)) AS BIGINT) AS "\1",
        TRY_CAST(COLUMNS('^(.*_(?:amount|surcharge|distance|tax)|extra)$')::VARCHAR AS DECIMAL(38, 9)) AS "\1",
        '_dbt_utils_surrogate_key_null_' AS absent
    FROM yellow_editions
    WHERE vendorid IS NOT NULL
)
SELECT DISTINCT ON (tripid)
    md5(coalesce(vendorid::VARCHAR, absent) || '-' || coalesce(pickup_datetime::VARCHAR, absent)) AS tripid,
    vendorid, ratecodeid, pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, 1::BIGINT AS trip_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, 0::DECIMAL(38, 9) AS ehail_fee, improvement_surcharge,
    total_amount, coalesce(converted.payment_type, 0) AS payment_type,
    coalesce(label, 'EMPTY') AS payment_type_description, issue_no
FROM converted LEFT JOIN payment_labels ON code = converted.payment_type
ORDER BY
    issue_no DESC, total_amount DESC, ratecodeid DESC, pulocationid DESC, dolocationid DESC, dropoff_datetime DESC,
    store_and_fwd_flag DESC, passenger_count DESC, trip_distance DESC, fare_amount DESC, extra DESC, mta_tax DESC,
    tip_amount DESC, tolls_amount DESC, improvement_surcharge DESC, coalesce(converted.payment_type, 0) DESC
