WITH cells AS (
    SELECT 'yellow' AS feed, *
    FROM (
        SELECT
            file_month,
            COLUMNS(* EXCLUDE (file_month, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))::VARCHAR
        FROM yellow_trips
    )
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
    UNION ALL
    SELECT 'green', *
    FROM (
        SELECT
            file_month,
            COLUMNS(* EXCLUDE (file_month, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag))::VARCHAR
        FROM green_trips
    )
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
)
SELECT
    feed, file_month, column_name, count(*) AS row_count,
    count(*) FILTER (number IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(number)) AS nonfinite_count,
    count(DISTINCT if(number = 0, '0', text)) FILTER (isfinite(number)) AS distinct_count,
    count(*) FILTER (isfinite(number) AND number <> floor(number)) AS fraction_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM (SELECT *, text::DOUBLE AS number FROM cells)
GROUP BY ALL
