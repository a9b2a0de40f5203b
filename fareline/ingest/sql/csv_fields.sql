-- Each field of each data line that has 18 well-quoted fields, and which kinds of value it could be.
SELECT
    *,
    regexp_full_match(value, '-?\d{1,18}') AS is_integer,
    regexp_full_match(value, '-?\d+(\.\d+)?') AS is_number,
    value IS NOT DISTINCT FROM strftime(try_strptime(value, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS is_time
FROM (
    SELECT file_name, line_no, field_no,
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS value
    FROM (
        SELECT
            file_name, line_no, unnest(range(1, 19))::INT AS field_no,
            unnest(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)) AS field
        FROM yellow_csv_lines
        WHERE line_no > 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){18}')
    )
)
