-- uses: reported_facts
WITH calendar AS (
    SELECT *, unnest(range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT service_type, pickup_borough FROM reported_facts)
),
days AS (
    SELECT service_type, pickup_borough, pickup_date, count(tripid) AS trips, sum(coalesce(total_amount, 0)) AS revenue
    FROM calendar
    LEFT JOIN (SELECT *, pickup_datetime::DATE AS pickup_date FROM reported_facts)
        USING (service_type, pickup_borough, pickup_date)
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (series RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS revenue_7d,
    sum(revenue) OVER (series RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 364 DAYS PRECEDING)
        AS revenue_year_ago
FROM days
WINDOW series AS (PARTITION BY service_type, pickup_borough ORDER BY pickup_date)
