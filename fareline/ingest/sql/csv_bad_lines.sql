-- uses: csv_fields
SELECT
    file_name, line_no,
    CASE WHEN bad_times IS NULL THEN 'field_count' WHEN bad_times > 0 THEN 'timestamp' ELSE 'number' END AS reason,
    line_text
FROM yellow_csv_lines
LEFT JOIN (
    SELECT
        file_name, line_no,
        count(*) FILTER (field_no IN (2, 3) AND NOT is_time) AS bad_times,
        count(*) FILTER (field_no NOT IN (2, 3, 7) AND NOT is_number) AS bad_numbers
    FROM csv_fields
    GROUP BY ALL
) USING (file_name, line_no)
WHERE line_no > 1 AND line_text <> '' AND bad_times + bad_numbers IS DISTINCT FROM 0
