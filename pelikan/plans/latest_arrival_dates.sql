-- The three latest arrival dates of the ping table with their row counts.
SELECT calling_date, count(*) AS rows
FROM pings
GROUP BY calling_date
ORDER BY calling_date DESC
LIMIT 3
