-- uses: raw_rows
SELECT
    feed, file_month, count(*) AS row_count,
    count(*) FILTER (date_trunc('month', pickup_datetime) = file_month) AS in_month,
    count(*) FILTER (pickup_datetime < file_month AND pickup_datetime >= file_month - INTERVAL 12 MONTHS) AS late,
    count(*) FILTER (pickup_datetime < file_month - INTERVAL 12 MONTHS) AS stale,
    count(*) FILTER (pickup_datetime >= file_month + INTERVAL 1 MONTH) AS ahead,
    count(*) FILTER (pickup_datetime IS NULL) AS undated
FROM raw_rows
GROUP BY ALL
