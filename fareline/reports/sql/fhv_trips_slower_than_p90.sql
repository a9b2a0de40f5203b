-- uses: fhv_durations, fhv_route_p90
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, duration_seconds, p90
FROM fhv_durations JOIN fhv_route_p90 USING (year, month, pulocationid, dolocationid)
WHERE duration_seconds > p90
