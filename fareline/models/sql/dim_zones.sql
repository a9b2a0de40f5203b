SELECT * REPLACE (replace(service_zone, 'Boro', 'Green') AS service_zone) FROM taxi_zones
