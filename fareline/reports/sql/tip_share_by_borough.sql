-- uses: borough_tips
SELECT pickup_borough AS borough, prop_tipped_amount, nrows FROM borough_tips
