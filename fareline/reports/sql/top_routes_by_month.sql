-- uses: reported_facts
SELECT *, (rank() OVER (PARTITION BY service_type, pickup_month ORDER BY revenue DESC))::INT AS place
FROM (
    SELECT
        service_type, pickup_month, pickup_locationid, dropoff_locationid,
        count(*) AS trips, sum(coalesce(total_amount, 0)) AS revenue
    FROM reported_facts
    GROUP BY ALL
)
QUALIFY place <= 10
