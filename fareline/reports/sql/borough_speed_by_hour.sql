-- Positions are in hundredths, counted from 0.
-- uses: reported_facts
SELECT pickup_borough, weekday, hour, trips, p[1] AS median_mph, p[2] AS p10_mph
FROM (
    SELECT
        *,
        [
            x[pos // 100 + 1] + (x[least(pos // 100 + 2, trips)] - x[pos // 100 + 1]) * (pos % 100 / 100)
            FOR pos IN [(trips - 1) * 50, (trips - 1) * 10]
        ] AS p
    FROM (
        SELECT
            pickup_borough, isodow(pickup_datetime)::INT AS weekday, hour(pickup_datetime)::INT AS hour,
            count(*) AS trips, list_sort(list(3600 * trip_distance::DOUBLE / duration_seconds)) AS x
        FROM reported_facts
        WHERE duration_seconds > 0 AND trip_distance > 0
        GROUP BY ALL
    )
)
