-- uses: stg_green_trips, stg_yellow_trips, stg_fhv_trips
SELECT 'stg_green_trips' AS model, count(*) AS full_rows, least(count(*), 100) AS test_rows FROM stg_green_trips
UNION ALL SELECT 'stg_yellow_trips', count(*), least(count(*), 100) FROM stg_yellow_trips
UNION ALL SELECT 'stg_fhv_trips', count(*), count(*) FROM stg_fhv_trips
