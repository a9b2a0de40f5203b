-- uses: fhv_durations
SELECT
    year, month, pulocationid, dolocationid, pickup_zone, dropoff_zone,
    count(*) AS trips, round(quantile_cont(duration_seconds, 0.9), 4) AS p90
FROM fhv_durations
WHERE duration_seconds IS NOT NULL
GROUP BY ALL
