-- uses: ranked_cab_rows
WITH first_reports AS (
    SELECT DISTINCT ON (service_type, tripid)
        lower(service_type) AS feed, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
        date_diff('month', pickup_month, file_month)::INT AS lag_months
    FROM ranked_cab_rows
    ORDER BY file_month
)
SELECT DISTINCT
    *,
    count(*) OVER (PARTITION BY feed, pickup_month, lag_months) AS new_trips,
    cume_dist() OVER (PARTITION BY feed, pickup_month ORDER BY lag_months) AS share_known
FROM first_reports
