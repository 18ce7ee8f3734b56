-- Cleaned orders and their payments per purchase month.
-- uses: cleaned_tables
, pairs AS (SELECT DISTINCT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month FROM orders_c WHERE order_id IS NOT NULL)
SELECT month, count(*) AS orders,
  CAST(coalesce(sum(paid), 0) AS DECIMAL(22, 2)) AS payment_total
FROM pairs LEFT JOIN (SELECT order_id AS poid, sum(payment_value) AS paid FROM payments_c GROUP BY order_id) p ON pairs.order_id = p.poid
GROUP BY month
