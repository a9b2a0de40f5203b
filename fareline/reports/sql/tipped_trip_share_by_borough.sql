-- uses: borough_tips
SELECT pickup_borough, prop_trips_w_tips, nrows FROM borough_tips
