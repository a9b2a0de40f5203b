-- The rows of every edition of every yellow month.
SELECT *, 1 AS issue_no FROM yellow_trips UNION ALL BY NAME SELECT * FROM yellow_reissues
