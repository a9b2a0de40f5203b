-- uses: ranked_cab_rows
SELECT * EXCLUDE (service_type, file_month, copy_no) FROM ranked_cab_rows WHERE service_type = 'Green' AND copy_no = 1
