-- uses: reported_facts
SELECT
    service_type, pickup_month, payment_type_description,
    count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips,
    count(*) / sum(count(*)) OVER (PARTITION BY service_type, pickup_month) AS trip_share
FROM reported_facts
GROUP BY service_type, pickup_month, payment_type_description
