-- Raw for-hire rows with both base numbers cleaned.
SELECT
    pickup_datetime, sr_flag, file_month,
    nullif(
        translate(trim(COLUMNS('^(.*)_base_num.*$'), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        ''
    ) AS "\1"
FROM fhv_trips
