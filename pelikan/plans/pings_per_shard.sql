-- Ping rows and distinct subscribers per shard (last digit of the subscriber id).
SELECT right(CAST(hash_msisdn AS VARCHAR), 1) AS shard,
       count(*) AS rows,
       count(DISTINCT hash_msisdn) AS subscribers
FROM pings
GROUP BY 1
