-- uses: all_trips, known_zones
WITH RECURSIVE links AS (
    SELECT DISTINCT ON (src) pickup_locationid AS src, dropoff_locationid AS dst
    FROM all_trips
    WHERE pickup_locationid <> dropoff_locationid
    GROUP BY ALL
    ORDER BY count(*) DESC, dst
),
neighbours AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reachable AS (
    SELECT locationid, locationid AS other FROM known_zones
    UNION
    SELECT locationid, dst FROM reachable JOIN neighbours ON src = other
)
SELECT locationid, dst AS top_destination, min(other) AS catchment_id, count(*) AS catchment_zones
FROM reachable LEFT JOIN links ON src = locationid
GROUP BY ALL
