-- uses: ranked_cab_rows, known_zones
WITH for_hire AS (FROM fhv_trips WHERE dispatching_base_num IS NOT NULL)
SELECT
    model, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    count(*) FILTER (first_file < DATE '2019-12-01') AS rows_before, count(*) AS rows_after
FROM (
    SELECT 'stg_' || lower(service_type) || '_trips' AS model, pickup_datetime, min(file_month) AS first_file
    FROM ranked_cab_rows
    GROUP BY service_type, tripid, pickup_datetime
    UNION ALL
    SELECT 'stg_fhv_trips', pickup_datetime, file_month FROM for_hire
    UNION ALL
    SELECT 'dim_fhv_trips', pickup_datetime, file_month FROM for_hire
    WHERE pulocationid IN (SELECT locationid FROM known_zones) AND dolocationid IN (SELECT locationid FROM known_zones)
)
GROUP BY ALL
