-- uses: ranked_cab_rows
SELECT service_type, tripid, copies, versions, kept_total, dropped_total
FROM (
    SELECT
        service_type, tripid, count(*) AS copies, any_value(total_amount) FILTER (copy_no = 1) AS kept_total,
        sum(coalesce(total_amount, 0)) FILTER (copy_no > 1) AS dropped_total
    FROM ranked_cab_rows
    GROUP BY ALL
)
JOIN (
    SELECT service_type, tripid, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (file_month, copy_no) FROM ranked_cab_rows)
    GROUP BY ALL
) USING (service_type, tripid)
WHERE copies > 1
