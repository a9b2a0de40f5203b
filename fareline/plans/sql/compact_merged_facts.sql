-- uses: fact_trips
SELECT * FROM fact_trips
