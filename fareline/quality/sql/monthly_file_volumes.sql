-- uses: raw_rows
WITH expected AS (
    SELECT feed, unnest(range(DATE '2019-01-01', until, INTERVAL 1 MONTH))::DATE AS file_month
    FROM (
        VALUES ('yellow', DATE '2021-01-01'), ('green', DATE '2021-01-01'), ('fhv', DATE '2020-01-01')
    ) feeds (feed, until)
),
files AS (
    SELECT feed, file_month, count(*) AS row_count, count(*) / day(last_day(file_month)) AS rate
    FROM raw_rows
    GROUP BY feed, file_month
),
compared AS (
    SELECT *, avg(rate) OVER (PARTITION BY feed ORDER BY file_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS usual
    FROM files
)
SELECT
    feed, file_month, coalesce(row_count, 0) AS row_count,
    coalesce(rate, 0) AS rows_per_day, usual AS usual_rows_per_day,
    CASE
        WHEN rate IS NULL THEN 'missing'
        WHEN rate < 0.75 * usual THEN 'low'
        WHEN rate > 1.25 * usual THEN 'high'
        ELSE 'usual'
    END AS status
FROM expected FULL JOIN compared USING (feed, file_month)
