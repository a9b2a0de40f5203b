-- uses: stg_green_trips, stg_yellow_trips, stg_fhv_trips, dim_fhv_trips, dim_zones, fact_trips
-- uses: quarterly_revenue_yoy, valid_fares, fhv_second_slowest_destination
SELECT 'stg_green_trips' AS model, 'view' AS materialization, count(*) AS row_count FROM stg_green_trips
UNION ALL SELECT 'stg_yellow_trips', 'view', count(*) FROM stg_yellow_trips
UNION ALL SELECT 'stg_fhv_trips', 'view', count(*) FROM stg_fhv_trips
UNION ALL SELECT 'dim_fhv_trips', 'view', count(*) FROM dim_fhv_trips
UNION ALL SELECT 'dim_zones', 'table', count(*) FROM dim_zones
UNION ALL SELECT 'fact_trips', 'table', count(*) FROM fact_trips
UNION ALL SELECT 'quarterly_revenue_yoy', 'table', count(*) FROM quarterly_revenue_yoy
UNION ALL SELECT 'monthly_fare_percentiles', 'table', count(DISTINCT (service_type, year, month)) FROM valid_fares
UNION ALL SELECT 'fhv_second_slowest_destination', 'table', count(*) FROM fhv_second_slowest_destination
