-- The n-th refund of a trip pairs up with its n-th charge of the same size.
-- uses: converted_cab_rows
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trip, total_amount) AS nth
    FROM (
        SELECT struct_pack(vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid) AS trip,
            total_amount
        FROM converted_cab_rows
        WHERE feed = 'yellow'
    )
)
SELECT
    date_trunc('month', refund.trip.pickup_datetime)::DATE AS pickup_month,
    count(*) AS refunds, count(charge.nth) AS matched_refunds,
    sum(coalesce(charge.total_amount, 0)) AS matched_amount,
    sum(if(charge.nth IS NULL, -refund.total_amount, 0)) AS unmatched_amount
FROM numbered refund
LEFT JOIN numbered charge
    ON charge.trip IS NOT DISTINCT
    FROM refund.trip AND charge.total_amount = -refund.total_amount AND charge.nth = refund.nth
WHERE refund.total_amount < 0
GROUP BY ALL
