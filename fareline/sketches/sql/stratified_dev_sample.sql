-- uses: fact_trips
SELECT
    service_type, tripid, pickup_month, pickup_borough, total_amount,
    count(*) OVER stratum / ceil(count(*) OVER stratum / 100) AS weight
FROM (SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month FROM fact_trips)
WINDOW stratum AS (PARTITION BY service_type, pickup_month, pickup_borough)
QUALIFY row_number() OVER (stratum ORDER BY tripid) <= ceil(count(*) OVER stratum / 100)
