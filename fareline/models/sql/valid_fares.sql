-- uses: reported_facts
SELECT service_type, year, quarter, month, fare_amount
FROM reported_facts
WHERE payment_type IN (1, 2) AND fare_amount > 0 AND trip_distance > 0
