-- uses: raw_rows
SELECT feed, pulocationid, dolocationid, count(*) AS trips
FROM raw_rows
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY feed, pulocationid, dolocationid
QUALIFY count(*) >= 0.002 * sum(count(*)) OVER (PARTITION BY feed)
