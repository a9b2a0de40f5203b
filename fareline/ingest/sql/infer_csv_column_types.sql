-- uses: csv_fields
SELECT
    file_name, field_no,
    CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(is_integer) THEN 'bigint'
        WHEN bool_and(is_number) THEN 'double'
        WHEN bool_and(is_time) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count
FROM (SELECT file_name, unnest(range(1, 19))::INT AS field_no FROM (SELECT DISTINCT file_name FROM yellow_csv_lines))
LEFT JOIN csv_fields USING (file_name, field_no)
GROUP BY file_name, field_no
