-- uses: reported_facts
SELECT
    locationid, isodow(moment)::INT AS weekday, hour(moment)::INT AS hour,
    count(*) FILTER (inflow < 0) AS pickups, count(*) FILTER (inflow > 0) AS dropoffs, sum(inflow)::BIGINT AS net_inflow
FROM (
    SELECT pickup_locationid AS locationid, pickup_datetime AS moment, -1 AS inflow FROM reported_facts
    UNION ALL
    SELECT dropoff_locationid, dropoff_datetime, 1 FROM reported_facts WHERE dropoff_datetime IS NOT NULL
)
GROUP BY ALL
