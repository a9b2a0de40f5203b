-- uses: raw_rows
SELECT
    feed, trip_end, id AS locationid,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN zone.locationid IS NULL THEN 'not_listed'
        WHEN borough IS NULL THEN 'null_borough'
        ELSE 'unknown_borough'
    END AS reason,
    count(*) AS trips
FROM (SELECT feed, unnest(['pickup', 'dropoff']) AS trip_end, unnest([pulocationid, dolocationid]) AS id FROM raw_rows)
LEFT JOIN taxi_zones zone ON zone.locationid = id
WHERE coalesce(borough, 'Unknown') = 'Unknown'
GROUP BY ALL
