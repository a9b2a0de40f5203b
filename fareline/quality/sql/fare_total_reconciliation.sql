-- uses: converted_cab_rows
SELECT
    feed, file_month, count(*) AS checked,
    count(*) FILTER (gap > 0.01) AS total_too_high, count(*) FILTER (gap < -0.01) AS total_too_low, sum(gap) AS net_gap
FROM (
    SELECT
        feed, file_month,
        total_amount - list_sum([
            0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
            airport_fee, ehail_fee
        ]) AS gap
    FROM converted_cab_rows
    WHERE total_amount IS NOT NULL
)
GROUP BY ALL
