-- uses: cleaned_fhv_rows
SELECT
    *,
    (date_diff('month', lag(pickup_month) OVER (PARTITION BY base ORDER BY pickup_month), pickup_month) - 1)::INT
        AS silent_months
FROM (
    SELECT
        dispatching AS base, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
        count(*) AS trips, count(DISTINCT pickup_datetime::DATE) AS active_days,
        count(*) FILTER (sr_flag > 0) AS shared_trips, count(*) FILTER (affiliated <> dispatching) AS borrowed_trips
    FROM cleaned_fhv_rows
    WHERE dispatching IS NOT NULL AND year(pickup_datetime) = 2019
    GROUP BY ALL
)
