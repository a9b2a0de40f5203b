-- uses: yellow_editions, known_zones
WITH sides AS (
    SELECT 'before' AS side, * FROM yellow_editions WHERE issue_no = 1
    UNION ALL
    SELECT 'after', * FROM yellow_editions QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
),
converted AS (
    SELECT
        side, tpep_pickup_datetime AS pickup, TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9)) AS total,
        TRY_CAST(TRY_CAST(COLUMNS('^(.*id)$')::VARCHAR AS DECIMAL(38, 0)) AS BIGINT) AS "\1"
    FROM sides
    WHERE vendorid IS NOT NULL AND year(tpep_pickup_datetime) IN (2019, 2020)
),
winners AS (
    SELECT DISTINCT ON (side, vendorid, pickup) * FROM converted
    ORDER BY total DESC, ratecodeid DESC, pulocationid DESC, dolocationid DESC
),
totals AS (
    SELECT
        date_trunc('month', pickup)::DATE AS pickup_month, borough AS pickup_borough,
        count(*) FILTER (side = 'before') AS trips_before, count(*) FILTER (side = 'after') AS trips_after,
        coalesce(sum(total) FILTER (side = 'before'), 0) AS revenue_before,
        coalesce(sum(total) FILTER (side = 'after'), 0) AS revenue_after
    FROM winners JOIN known_zones ON locationid = pulocationid
    WHERE dolocationid IN (SELECT locationid FROM known_zones)
    GROUP BY ALL
)
SELECT *, revenue_after - revenue_before AS revenue_change
FROM totals
WHERE trips_before <> trips_after OR revenue_before <> revenue_after
