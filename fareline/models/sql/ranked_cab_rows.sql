-- The rows with a vendor in their staged form, numbered within their key from the one that staging keeps.
-- uses: converted_cab_rows, payment_labels
SELECT
    service_type, file_month,
    md5(coalesce(vendorid::VARCHAR, absent) || '-' || coalesce(pickup_datetime::VARCHAR, absent)) AS tripid,
    vendorid, ratecodeid, pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
    coalesce(payment_type, 0) AS payment_type,
    coalesce(label, 'EMPTY') AS payment_type_description,
    row_number() OVER (
        PARTITION BY service_type, vendorid, pickup_datetime
        ORDER BY
            total_amount DESC, ratecodeid DESC, pulocationid DESC, dolocationid DESC, dropoff_datetime DESC,
            store_and_fwd_flag DESC, passenger_count DESC, trip_distance DESC, trip_type DESC, fare_amount DESC,
            extra DESC, mta_tax DESC, tip_amount DESC, tolls_amount DESC, ehail_fee DESC,
            improvement_surcharge DESC, coalesce(payment_type, 0) DESC
    ) AS copy_no
FROM (SELECT *, '_dbt_utils_surrogate_key_null_' AS absent FROM converted_cab_rows WHERE has_vendor)
LEFT JOIN payment_labels ON code = payment_type
