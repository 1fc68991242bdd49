-- Inbound roamers and their pings per month of the fix and normalised home country.
SELECT strftime(datetime, '%Y-%m') AS month,
       upper(trim(country)) AS country,
       count(DISTINCT hash_msisdn) AS visitors,
       count(*) AS pings
FROM pings
WHERE country IS NOT NULL
GROUP BY 1, 2
