-- uses: raw_rows, ranked_cab_rows, known_zones
WITH candidates AS (
    SELECT feed, has_sender, 1 AS copy_no, pulocationid, dolocationid FROM raw_rows WHERE feed = 'fhv' OR NOT has_sender
    UNION ALL
    SELECT lower(service_type), true, copy_no, pickup_locationid, dropoff_locationid FROM ranked_cab_rows
),
fates AS (
    SELECT
        feed,
        CASE
            WHEN NOT has_sender THEN 'no_sender'
            WHEN copy_no > 1 THEN 'repeated_key'
            WHEN NOT EXISTS (FROM known_zones WHERE locationid = pulocationid) THEN 'no_pickup_zone'
            WHEN NOT EXISTS (FROM known_zones WHERE locationid = dolocationid) THEN 'no_dropoff_zone'
            ELSE 'kept'
        END AS fate
    FROM candidates
)
SELECT
    feed, count(fate) AS raw_rows,
    count(*) FILTER (fate = 'no_sender') AS no_sender,
    count(*) FILTER (fate = 'repeated_key') AS repeated_key,
    count(*) FILTER (fate = 'no_pickup_zone') AS no_pickup_zone,
    count(*) FILTER (fate = 'no_dropoff_zone') AS no_dropoff_zone,
    count(*) FILTER (fate = 'kept') AS kept
FROM (VALUES ('yellow'), ('green'), ('fhv')) feeds (feed) LEFT JOIN fates USING (feed)
GROUP BY feed
