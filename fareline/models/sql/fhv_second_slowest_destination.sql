-- uses: fhv_durations
SELECT *
FROM (
    SELECT DISTINCT pickup_zone, dropoff_zone, round(quantile_cont(duration_seconds, 0.9), 4) AS p90
    FROM fhv_durations
    WHERE (year, month) = (2019, 11) AND lower(pickup_zone) IN ('velmora airport', 'noquay', 'tarnwick east')
    GROUP BY pulocationid, dolocationid, pickup_zone, dropoff_zone
)
QUALIFY rank() OVER (PARTITION BY pickup_zone ORDER BY p90 DESC NULLS LAST) = 2
