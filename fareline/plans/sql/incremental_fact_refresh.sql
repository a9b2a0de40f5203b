-- Both sides are full builds: one from the files before November 2020, one from all files.
-- uses: ranked_cab_rows, known_zones
SELECT
    service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    count(*) FILTER (won_before) AS trips_before, count(*) FILTER (copy_no = 1) AS trips_after,
    sum(total_amount) FILTER (copy_no = 1) AS revenue_after
FROM (
    SELECT *, copy_no = min(copy_no) FILTER (file_month < DATE '2020-11-01') OVER (PARTITION BY service_type, tripid)
        AS won_before
    FROM ranked_cab_rows
)
WHERE (won_before OR copy_no = 1)
    AND pickup_locationid IN (SELECT locationid FROM known_zones)
    AND dropoff_locationid IN (SELECT locationid FROM known_zones)
GROUP BY ALL
