-- uses: reported_facts
WITH totals AS (
    SELECT year, quarter, service_type, sum(total_amount) AS revenue, (sum(total_amount) * 1000000000)::HUGEINT AS nanos
    FROM reported_facts
    GROUP BY ALL
)
SELECT
    now.* EXCLUDE (nanos), ago.revenue AS revenue_last_q,
    sign(now.nanos - ago.nanos) * sign(ago.nanos)
        * ((20000 * abs(now.nanos - ago.nanos) + abs(ago.nanos)) // nullif(2 * abs(ago.nanos), 0)) / 100 AS growth
FROM totals now
LEFT JOIN totals ago ON ago.year = now.year - 1 AND ago.quarter = now.quarter AND ago.service_type = now.service_type
