-- Channel, order key, SKU and purchase time (Asia/Jakarta, UTC+7) decoded from every allocation's order key.
WITH k AS (
    SELECT transaction_id, event_date, substr(transaction_id, 3, 11) AS hx
    FROM allocations
),
n AS (
    SELECT *,
           CASE WHEN regexp_full_match(hx, '[0-9A-Fa-f]{11}') THEN CAST('0x' || hx AS BIGINT) END AS v
    FROM k
),
s AS (
    SELECT *, CASE WHEN starts_with(hx, '000') THEN v ELSE v // 1000 END AS secs FROM n
)
SELECT transaction_id, event_date,
       substr(transaction_id, 1, 2) AS channel,
       substr(transaction_id, 1, 32) AS order_key,
       substr(transaction_id, 19, 13) AS sku,
       make_timestamp(secs * 1000000) + INTERVAL 7 HOUR AS purchase_ts,
       strftime(make_timestamp(secs * 1000000) + INTERVAL 7 HOUR, '%Y-%m-%d') AS purchase_date
FROM s
