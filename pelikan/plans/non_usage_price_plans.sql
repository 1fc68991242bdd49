-- Price plans of purchases: $staged holds the staged non-usage purchases of the run date 2024-06-05.
WITH bought AS (
  SELECT DISTINCT transaction_id, msisdn FROM staged WHERE brand IS NULL OR lower(brand) <> 'nusapasca'
), plans AS (
  SELECT msisdn, provider_id FROM price_plans WHERE feed = 'snapshot' AND event_date = '2024-06-03'
), orders AS (
  SELECT left(order_id, 32) AS order_key, offer_id FROM price_plans
  WHERE ((NOT rejected AND event_date BETWEEN '2024-06-01' AND '2024-06-03')
      OR (rejected AND event_date = '2024-06-05' AND trx_date BETWEEN '2024-06-01' AND '2024-06-03'))
    AND ((feed = 'chg' AND pre_post_flag = '1')
      OR (feed = 'evoucher' AND status = '3' AND redeem_state = '3' AND bid_flag IS NULL)
      OR (feed = 'ngrs' AND upper(processing_code) IN (
        'RECHARGEREVERSAL', 'STOCKRECHARGEPACKAGE', 'STOCKRECHARGEPACKAGEFIXED', 'MODERNSTOCKRECHARGEPACKAGE',
        'RESERVESTOCKPACKAGEWITHEMONEY', 'RESERVESTOCKPACKAGEWITHEMONEYTP')))
)
SELECT DISTINCT transaction_id, b.msisdn, TRY_CAST(coalesce(provider_id, offer_id) AS INTEGER) AS price_plan_id
FROM bought b LEFT JOIN plans p ON b.msisdn = p.msisdn LEFT JOIN orders o ON left(transaction_id, 32) = order_key
