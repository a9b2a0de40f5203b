-- Positions are in hundredths, counted from 0.
-- uses: valid_fares
SELECT service_type, year, month, trips, p[1] AS p97, p[2] AS p95, p[3] AS p90
FROM (
    SELECT
        *,
        [
            x[pos // 100 + 1] + (x[least(pos // 100 + 2, trips)] - x[pos // 100 + 1]) * (pos % 100 / 100)
            FOR pos IN [(trips - 1) * 97, (trips - 1) * 95, (trips - 1) * 90]
        ] AS p
    FROM (
        SELECT service_type, year, month, count(*) AS trips, list_sort(list(fare_amount::DOUBLE)) AS x
        FROM valid_fares
        GROUP BY ALL
    )
)
