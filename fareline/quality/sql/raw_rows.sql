-- The raw rows of all three feeds, in the columns that they share.
SELECT *
FROM (
    SELECT 'yellow', file_month, vendorid IS NOT NULL, tpep_pickup_datetime, pulocationid, dolocationid
    FROM yellow_trips
    UNION ALL
    SELECT 'green', file_month, vendorid IS NOT NULL, lpep_pickup_datetime, pulocationid, dolocationid
    FROM green_trips
    UNION ALL
    SELECT 'fhv', file_month, dispatching_base_num IS NOT NULL, pickup_datetime, pulocationid, dolocationid
    FROM fhv_trips
) feeds (feed, file_month, has_sender, pickup_datetime, pulocationid, dolocationid)
