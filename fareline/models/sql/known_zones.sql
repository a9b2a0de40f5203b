SELECT locationid, borough, zone FROM taxi_zones WHERE borough <> 'Unknown'
